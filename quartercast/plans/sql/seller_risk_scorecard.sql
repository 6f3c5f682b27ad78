-- uses: refresh_enriched_deals
SELECT user_id, sales_level, count(deal_id) AS deal_count,
       coalesce(sum(monthly_amount), 0) AS total_amount,
       count(*) FILTER (is_stale) AS stale_deals,
       count(*) FILTER (live_at_risk OR onboarding_at_risk) AS slipping_deals,
       count(*) FILTER (blocked_count > 0) AS blocked_deals,
       count(*) FILTER (has_hygiene_issues) AS untidy_deals,
       count(*) FILTER (change_label = 'Negative change') AS worsened_deals,
       coalesce(sum(monthly_amount) FILTER (
         is_stale OR live_at_risk OR onboarding_at_risk OR blocked_count > 0
         OR has_hygiene_issues OR change_label = 'Negative change'), 0) AS flagged_amount,
       flagged_amount / nullif(total_amount, 0) AS flagged_share
FROM seller_roster LEFT JOIN refresh_enriched_deals USING (user_id)
GROUP BY user_id, sales_level
