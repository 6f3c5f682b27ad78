-- uses: blocker_impact
SELECT blocker_id, deal_id, blocker_name, account_name, owner_name, category, blocker_type, comment,
       chain, region_3, deal_link, monthly_amount, blocked_amount, blocked_count,
       friction_amount, friction_count, idea_reference, idea_name, idea_status, idea_link
FROM blocker_impact WHERE snapshot_date = DATE '2026-06-24'
