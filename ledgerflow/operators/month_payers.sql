-- Known customers paying in August 2016 and their fallback team.
WITH m AS (SELECT * FROM receipts WHERE paid_at >= TIMESTAMP '2016-08-01 00:00:00' AND paid_at < TIMESTAMP '2016-09-01 00:00:00'),
rt AS (SELECT customer_id, team_id FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY paid_at DESC, receipt_id DESC) AS rn FROM m WHERE team_id IS NOT NULL) WHERE rn = 1)
SELECT a.customer_id, rt.team_id AS receipt_team_id, coalesce(a.team_id, rt.team_id) AS team_id
FROM accounts a LEFT JOIN rt ON rt.customer_id = a.customer_id WHERE a.customer_id IN (SELECT customer_id FROM m)
