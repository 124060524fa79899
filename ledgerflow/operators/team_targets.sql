-- Each team target for August 2016 by its target slot.
WITH mt AS (SELECT * FROM monthly_targets WHERE year = 2016 AND month = 8 LIMIT 1)
SELECT t.team_id, t.target_slot, CAST(CASE t.target_slot WHEN 1 THEN mt.target_1 WHEN 2 THEN mt.target_2 WHEN 3 THEN mt.target_3 WHEN 4 THEN mt.target_4 WHEN 5 THEN mt.target_5 WHEN 6 THEN mt.target_6 WHEN 7 THEN mt.target_7 WHEN 8 THEN mt.target_8 WHEN 10 THEN mt.target_10 END AS DECIMAL(18,4)) AS target FROM teams t LEFT JOIN mt ON true
