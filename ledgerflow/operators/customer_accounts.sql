-- One wide row per customer with team, latest agreement and notes.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC NULLS LAST, agreement_id DESC) AS rn
    FROM agreements) WHERE rn = 1), chosen_fu AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY follow_up_at DESC NULLS LAST, notes DESC NULLS LAST) AS rn
    FROM follow_ups) WHERE rn = 1)
SELECT a.customer_id, a.customer_name, a.team_id, tm.team, a.status, a.closed_on, l.agreement_id, k.label AS kind, p.label AS payment_method,
  l.monthly_fee, l.currency, l.finished, f.notes
FROM accounts a LEFT JOIN teams tm ON tm.team_id = a.team_id LEFT JOIN latest l ON l.customer_id = a.customer_id
LEFT JOIN codes k ON k.domain = 'agreement_kind' AND k.code = l.kind_id
LEFT JOIN codes p ON p.domain = 'payment_method' AND p.code = l.method_id
LEFT JOIN chosen_fu f ON f.customer_id = a.customer_id
