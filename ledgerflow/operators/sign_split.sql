-- Tracker customers by sign of their August 2016 team payments.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC NULLS LAST, agreement_id DESC) AS rn
    FROM agreements) WHERE rn = 1)
, m AS (SELECT * FROM receipts WHERE paid_at >= TIMESTAMP '2016-08-01 00:00:00' AND paid_at < TIMESTAMP '2016-09-01 00:00:00'),
t AS (SELECT customer_id, CAST(round(sum(team_fee)) AS BIGINT) AS paid_team FROM m GROUP BY customer_id),
p AS (SELECT a.customer_id FROM accounts a JOIN latest l ON l.customer_id = a.customer_id WHERE a.status = 2 AND l.finished = false
  UNION ALL SELECT customer_id FROM accounts WHERE status <> 2 AND customer_id IN (SELECT customer_id FROM m))
SELECT p.customer_id, t.paid_team, CASE WHEN t.paid_team < 0 THEN 'negative' ELSE 'positive' END AS section
FROM p LEFT JOIN t ON t.customer_id = p.customer_id
