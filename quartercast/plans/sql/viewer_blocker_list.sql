-- uses: blocker_impact
SELECT account_name, deal_name, blocker_name, snapshot_date, blocker_id, deal_id, owner_name,
       category, blocker_type, comment, deal_link, monthly_amount, blocked_amount, blocked_count,
       friction_amount, friction_count, idea_reference, idea_name, idea_status, idea_link
FROM blocker_impact
WHERE regexp_matches(chain, '(^|,) *ena\.vorlith@example\.com *(,|$)')
ORDER BY account_name NULLS FIRST, deal_name NULLS FIRST, blocker_name NULLS FIRST
