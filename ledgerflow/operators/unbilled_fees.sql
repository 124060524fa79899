-- Runs of months up to July 2016 that no fee line of a running agreement bills.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC NULLS LAST, agreement_id DESC) AS rn
    FROM agreements) WHERE rn = 1),
owed AS (
  SELECT l.agreement_id, l.customer_id, a.team_id, date_trunc('month', l.started_at) AS start,
    coalesce(l.monthly_fee, 0) * CASE WHEN l.currency = 'USD' THEN 4 ELSE 1 END AS fee
  FROM latest l JOIN accounts a ON a.customer_id = l.customer_id
  WHERE a.status = 2 AND l.finished = false AND l.started_at < TIMESTAMP '2016-08-01 00:00:00' AND coalesce(l.monthly_fee, 0) > 0),
missing AS (
  SELECT * FROM (SELECT *, CAST(unnest(generate_series(CAST(start AS TIMESTAMP), TIMESTAMP '2016-07-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM owed) o
  WHERE NOT EXISTS (SELECT 1 FROM instalments i WHERE i.agreement_id = o.agreement_id AND i.seq_no > 0 AND date_trunc('month', i.billed_at) = o.month)),
runs AS (
  SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY agreement_id ORDER BY month) AS run FROM missing),
undated AS (SELECT agreement_id, count(*) AS lines FROM instalments WHERE seq_no > 0 AND billed_at IS NULL GROUP BY agreement_id)
SELECT r.agreement_id, min(month) AS first_month, max(month) AS last_month, r.customer_id, r.team_id, count(*) AS months,
  CAST(count(*) * fee AS DECIMAL(18,4)) AS unbilled, coalesce(any_value(u.lines), 0) AS undated_lines
FROM runs r LEFT JOIN undated u ON u.agreement_id = r.agreement_id GROUP BY r.agreement_id, r.customer_id, r.team_id, r.fee, r.run
