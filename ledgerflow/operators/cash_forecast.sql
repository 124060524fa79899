-- Open monthly fees by team and the week in which the customer's usual delay ends.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC NULLS LAST, agreement_id DESC) AS rn
  FROM agreements) WHERE rn = 1),
lines AS (SELECT i.*, g.customer_id, CAST((CASE WHEN coalesce(g.eom_terms, false) THEN CAST(last_day(i.billed_at) AS TIMESTAMP) ELSE i.billed_at END)
    + to_days(g.credit_days + 1) AS DATE) AS due
  FROM instalments i JOIN agreements g USING (agreement_id) WHERE i.seq_no > 0),
delays AS (SELECT customer_id, date_diff('day', due, CAST(paid_at AS DATE)) AS delay FROM lines WHERE due IS NOT NULL AND paid_at IS NOT NULL),
own AS (SELECT customer_id, round(quantile_cont(delay, 0.5)) AS delay FROM delays GROUP BY customer_id),
expected AS (SELECT a.team_id, l.amount - l.paid AS balance,
    l.due + CAST(coalesce(o.delay, (SELECT round(quantile_cont(delay, 0.5)) FROM delays)) AS INTEGER) AS day
  FROM lines l JOIN latest t USING (agreement_id) JOIN accounts a ON a.customer_id = l.customer_id LEFT JOIN own o ON o.customer_id = l.customer_id
  WHERE a.status = 2 AND t.finished = false AND l.paid_at IS NULL AND l.amount - l.paid > 0
    AND l.customer_id NOT IN (SELECT customer_id FROM legal_cases WHERE finished = false))
SELECT team_id, CASE WHEN day >= DATE '2016-08-15' THEN CAST(date_trunc('week', day) AS DATE) END AS week_start,
  count(*) AS lines, CAST(sum(balance) AS DECIMAL(18,4)) AS amount
FROM expected GROUP BY ALL
