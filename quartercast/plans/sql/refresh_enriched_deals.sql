-- uses: deal_attribution, open_deals, blocker_summary, note_markers, note_freshness
-- uses: deal_countdown, document_compliance, slippage_risk, hygiene_checks, movement_flags
SELECT * REPLACE (coalesce(blocked_count, 0) AS blocked_count,
                  coalesce(friction_count, 0) AS friction_count)
FROM (SELECT user_id, email, deal_id FROM deal_attribution)
JOIN open_deals USING (deal_id)
LEFT JOIN blocker_summary USING (deal_id)
JOIN note_markers USING (deal_id)
JOIN note_freshness USING (deal_id)
JOIN deal_countdown USING (deal_id)
JOIN document_compliance USING (deal_id)
JOIN slippage_risk USING (deal_id)
JOIN hygiene_checks USING (deal_id)
JOIN movement_flags USING (deal_id)
