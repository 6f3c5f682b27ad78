-- uses: open_deal_rows
SELECT deal_id,
  coalesce('<a href="' || list_filter(documents, lambda item: item.type = 'Eval Doc')[1].link
             || '" target="_blank">Eval Doc</a>',
           CASE WHEN monthly_amount >= 10000 AND stage IN (2, 3, 4)
                     AND contains(eval_path, 'Guided POC') THEN 'Required'
                WHEN eval_path IS NULL THEN 'Unknown' ELSE 'Not Required' END) AS eval_doc,
  '<a href="' || list_filter(documents, lambda item: item.type = 'Onboarding Doc')[1].link
    || '" target="_blank">Onboarding Doc</a>' AS onboarding_doc
FROM open_deal_rows
