-- uses: blocker_ideas
SELECT blocker.*,
       '<a href="https://crm.example.com/deals/' || deal_id || '" target="_blank">'
         || replace(replace(replace(blocker.deal_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
         || '</a>' AS deal_link,
       monthly_amount,
       if(blocker_type = 'Blocked', monthly_amount, 0) AS blocked_amount,
       if(blocker_type = 'Blocked', 1, 0) AS blocked_count,
       if(blocker_type = 'Friction', monthly_amount, 0) AS friction_amount,
       if(blocker_type = 'Friction', 1, 0) AS friction_count,
       idea.reference AS idea_reference, idea.name AS idea_name,
       idea.status AS idea_status, idea.link AS idea_link
FROM blocker_ideas AS blocker JOIN deals USING (deal_id)
WHERE stage BETWEEN 1 AND 5
