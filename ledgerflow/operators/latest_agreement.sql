-- Each customer's latest agreement by start time, ties to the greatest id.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC NULLS LAST, agreement_id DESC) AS rn
    FROM agreements) WHERE rn = 1)
SELECT customer_id, agreement_id, started_at, finished FROM latest
