-- Overdue monthly fees per customer at 2016-08-15 by days since the credit deadline, and the part outside the monthly plan.
WITH latest AS (
  SELECT customer_id, arg_max(agreement_id, (coalesce(started_at, TIMESTAMP '0001-01-01'), agreement_id)) AS agreement_id
  FROM agreements GROUP BY customer_id),
planned AS (
  SELECT g.agreement_id FROM latest l JOIN agreements g ON g.agreement_id = l.agreement_id JOIN accounts a ON a.customer_id = g.customer_id
  WHERE a.status = 2 AND g.finished = false),
lines AS (
  SELECT g.customer_id, i.amount, g.agreement_id IN (SELECT agreement_id FROM planned) AS in_plan,
    (CASE WHEN coalesce(g.eom_terms, false) THEN CAST(last_day(i.billed_at) AS TIMESTAMP) ELSE i.billed_at END) + to_days(g.credit_days + 1) AS deadline
  FROM instalments i JOIN agreements g ON g.agreement_id = i.agreement_id
  WHERE i.seq_no > 0 AND i.amount > i.paid AND i.paid_at IS NULL),
aged AS (SELECT *, DATE '2016-08-15' - CAST(deadline AS DATE) AS age FROM lines WHERE deadline < TIMESTAMP '2016-08-15 00:00:00')
SELECT d.customer_id, any_value(a.team_id) AS team_id, count(*) AS overdue_count,
  CAST(coalesce(sum(amount) FILTER (age <= 30), 0) AS DECIMAL(18,4)) AS due_30,
  CAST(coalesce(sum(amount) FILTER (age > 30 AND age <= 60), 0) AS DECIMAL(18,4)) AS due_60,
  CAST(coalesce(sum(amount) FILTER (age > 60 AND age <= 90), 0) AS DECIMAL(18,4)) AS due_90,
  CAST(coalesce(sum(amount) FILTER (age > 90), 0) AS DECIMAL(18,4)) AS due_older,
  CAST(sum(amount) AS DECIMAL(18,4)) AS overdue_amount,
  CAST(coalesce(sum(amount) FILTER (NOT in_plan), 0) AS DECIMAL(18,4)) AS outside_plan
FROM aged d LEFT JOIN accounts a ON a.customer_id = d.customer_id GROUP BY d.customer_id
