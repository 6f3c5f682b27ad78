-- uses: refresh_enriched_deals, ramp_quarter_matrix, ramp_month_matrix, approval_summary
SELECT * REPLACE (coalesce(nullif(trim(migration_source, ' '), ''), 'N/A') AS migration_source,
                  coalesce(approval_digest, 'N/A') AS approval_digest)
FROM (SELECT * FROM refresh_enriched_deals
      QUALIFY user_id = min(user_id) OVER (PARTITION BY deal_id, email))
JOIN (SELECT * EXCLUDE (account_id, stage, monthly_amount, blocker_count, specialist, partner,
                        health)
      FROM deals) USING (deal_id)
JOIN ramp_quarter_matrix USING (deal_id)
JOIN ramp_month_matrix USING (deal_id)
LEFT JOIN approval_summary USING (deal_id)
