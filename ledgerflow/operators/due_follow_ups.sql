-- August 2016 follow-ups of customers with a known team and an agreement.
SELECT f.customer_id, a.team_id, f.follow_up_at, f.expected_collection, f.expected_team
FROM follow_ups f JOIN accounts a ON a.customer_id = f.customer_id
WHERE f.follow_up_at >= TIMESTAMP '2016-08-01 00:00:00' AND f.follow_up_at < TIMESTAMP '2016-09-01 00:00:00'
  AND a.team_id IN (SELECT team_id FROM teams) AND a.customer_id IN (SELECT customer_id FROM agreements)
