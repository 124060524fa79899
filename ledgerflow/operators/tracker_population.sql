-- Active customers plus inactive ones that paid in August 2016.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC NULLS LAST, agreement_id DESC) AS rn
    FROM agreements) WHERE rn = 1)
, m AS (SELECT * FROM receipts WHERE paid_at >= TIMESTAMP '2016-08-01 00:00:00' AND paid_at < TIMESTAMP '2016-09-01 00:00:00')
SELECT a.customer_id, true AS is_active FROM accounts a JOIN latest l ON l.customer_id = a.customer_id WHERE a.status = 2 AND l.finished = false
UNION ALL
SELECT customer_id, false FROM accounts WHERE status <> 2 AND customer_id IN (SELECT customer_id FROM m)
