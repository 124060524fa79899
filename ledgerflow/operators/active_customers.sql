-- Active-status customers whose latest agreement is open.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC NULLS LAST, agreement_id DESC) AS rn
    FROM agreements) WHERE rn = 1)
SELECT a.customer_id, l.agreement_id FROM accounts a JOIN latest l ON l.customer_id = a.customer_id WHERE a.status = 2 AND l.finished = false
