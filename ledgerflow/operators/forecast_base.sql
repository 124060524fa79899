-- Recurring forecast part of each active customer, August 2016.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC NULLS LAST, agreement_id DESC) AS rn
    FROM agreements) WHERE rn = 1),
pop AS (SELECT a.customer_id FROM accounts a JOIN latest l ON l.customer_id = a.customer_id
  WHERE a.status = 2 AND l.finished = false),
terms AS (
  SELECT l.*, CAST(l.bonus_from AS DATE) AS ws,
    CAST(coalesce(CAST(l.bonus_to AS DATE), CAST(l.started_at AS DATE) + to_months(l.term_months)) AS DATE) AS we
  FROM latest l WHERE l.customer_id IN (SELECT customer_id FROM pop)),
lines AS (
  SELECT i.*, t.ws, t.we,
    (CASE WHEN coalesce(t.eom_terms, false) THEN CAST(last_day(i.billed_at) AS TIMESTAMP) ELSE i.billed_at END)
      + to_days(t.credit_days + 1) AS deadline
  FROM instalments i JOIN terms t ON t.agreement_id = i.agreement_id),
tot AS (
  SELECT agreement_id,
    coalesce(sum(CASE WHEN seq_no = 0 AND amount - paid > 0 AND contains(lower(remark), 'bonus') THEN amount - paid END), 0) AS bonus_g,
    coalesce(sum(CASE WHEN seq_no = 0 AND amount - paid > 0 AND remark IS NOT NULL AND NOT contains(lower(remark), 'bonus') THEN amount - paid END), 0) AS special_g,
    count(*) FILTER (WHERE seq_no > 0 AND paid IS NOT NULL AND amount - paid > 0 AND paid_at IS NULL AND TIMESTAMP '2016-08-15 00:00:00' > deadline) AS overdue_count,
    coalesce(sum(CASE WHEN seq_no > 0 AND paid IS NOT NULL AND amount - paid > 0 AND paid_at IS NULL AND TIMESTAMP '2016-08-15 00:00:00' > deadline THEN amount END), 0) AS overdue_g,
    string_agg(CASE WHEN seq_no = 0 AND amount - paid > 0 THEN remark END, ', ' ORDER BY instalment_id) AS remarks,
    coalesce(sum(CASE WHEN seq_no <> 0 AND CAST(billed_at AS DATE) BETWEEN ws AND we THEN paid END), 0) AS fees_paid,
    coalesce(sum(CASE WHEN CAST(date_trunc('month', invoiced_at) AS DATE) BETWEEN ws AND we THEN savings END), 0) AS savings
  FROM lines GROUP BY agreement_id),
agr AS (
  SELECT t.customer_id, t.agreement_id, k.label AS kind, p.label AS payment_method,
    CAST(trunc(CASE WHEN t.currency = 'USD' THEN coalesce(t.monthly_fee, 0) * 4 ELSE coalesce(t.monthly_fee, 0) END) AS BIGINT) AS fee,
    CAST(coalesce(sign((CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) = 0 THEN NULL ELSE sign(CAST((o.bonus_g) * 10000 AS HUGEINT) * 10000) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) * ((2 * abs(CAST((o.bonus_g) * 10000 AS HUGEINT) * 10000) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1))) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)))) END)) * (abs((CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) = 0 THEN NULL ELSE sign(CAST((o.bonus_g) * 10000 AS HUGEINT) * 10000) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) * ((2 * abs(CAST((o.bonus_g) * 10000 AS HUGEINT) * 10000) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1))) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)))) END)) // 10000), 0) AS BIGINT) AS bonus_due,
    CAST(coalesce(sign((CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) = 0 THEN NULL ELSE sign(CAST((o.special_g) * 10000 AS HUGEINT) * 10000) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) * ((2 * abs(CAST((o.special_g) * 10000 AS HUGEINT) * 10000) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1))) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)))) END)) * (abs((CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) = 0 THEN NULL ELSE sign(CAST((o.special_g) * 10000 AS HUGEINT) * 10000) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) * ((2 * abs(CAST((o.special_g) * 10000 AS HUGEINT) * 10000) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1))) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)))) END)) // 10000), 0) AS BIGINT) AS special_due,
    CAST(coalesce(o.overdue_count, 0) AS BIGINT) AS overdue_count,
    CAST(coalesce(sign((CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) = 0 THEN NULL ELSE sign(CAST((o.overdue_g) * 10000 AS HUGEINT) * 10000) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) * ((2 * abs(CAST((o.overdue_g) * 10000 AS HUGEINT) * 10000) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1))) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)))) END)) * (abs((CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) = 0 THEN NULL ELSE sign(CAST((o.overdue_g) * 10000 AS HUGEINT) * 10000) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) * ((2 * abs(CAST((o.overdue_g) * 10000 AS HUGEINT) * 10000) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1))) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)))) END)) // 10000), 0) AS BIGINT) AS overdue_amount,
    o.remarks,
    CASE WHEN (t.ws IS NULL OR t.we IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END) = 0 OR (CAST((t.savings * 100 - t.fees_paid * coalesce(t.hurdle_pct, 0)) * 100000000 AS HUGEINT)) = 0) THEN NULL ELSE t.we END AS bonus_checkpoint,
    CAST(CASE WHEN (t.ws IS NULL OR t.we IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END) = 0 OR (CAST((t.savings * 100 - t.fees_paid * coalesce(t.hurdle_pct, 0)) * 100000000 AS HUGEINT)) = 0) THEN NULL WHEN (CAST((t.savings * 100 - t.fees_paid * coalesce(t.hurdle_pct, 0)) * 100000000 AS HUGEINT)) < 0 THEN 0
      ELSE CAST((CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 100000000) = 0 THEN NULL ELSE sign((CAST((t.savings * 100 - t.fees_paid * coalesce(t.hurdle_pct, 0)) * 100000000 AS HUGEINT)) * CAST(((CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END)) * 10000 AS HUGEINT)) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 100000000) * ((2 * abs((CAST((t.savings * 100 - t.fees_paid * coalesce(t.hurdle_pct, 0)) * 100000000 AS HUGEINT)) * CAST(((CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END)) * 10000 AS HUGEINT)) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 100000000)) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 100000000))) END) AS DECIMAL(38,4)) / 10000 END AS DECIMAL(18,4)) AS bonus_accrual
  FROM (SELECT x.*, coalesce(o2.fees_paid, 0) AS fees_paid, coalesce(o2.savings, 0) AS savings
        FROM terms x LEFT JOIN tot o2 ON o2.agreement_id = x.agreement_id) t
  LEFT JOIN tot o ON o.agreement_id = t.agreement_id
  LEFT JOIN codes k ON k.domain = 'agreement_kind' AND k.code = t.kind_id
  LEFT JOIN codes p ON p.domain = 'payment_method' AND p.code = t.method_id),
legal AS (
  SELECT customer_id, coalesce(bool_or(finished = false), false) AS is_legal FROM legal_cases GROUP BY customer_id),
chosen_fu AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY follow_up_at DESC NULLS LAST, notes DESC NULLS LAST) AS rn
    FROM follow_ups) WHERE rn = 1),
details AS (
  SELECT 'detail' AS row_kind, a.team_id, tm.team, a.customer_id, a.customer_name, g.payment_method, g.kind,
    coalesce(lg.is_legal, false) AS is_legal,
    coalesce(g.fee, 0) AS fee,
    coalesce(g.bonus_due, 0) AS bonus_due,
    coalesce(g.special_due, 0) AS special_due,
    coalesce(g.overdue_count, 0) AS overdue_count,
    coalesce(g.overdue_amount, 0) AS overdue_amount,
    coalesce(g.remarks, '') AS remarks,
    g.bonus_checkpoint, g.bonus_accrual,
    CAST(CASE WHEN coalesce(lg.is_legal, false) OR coalesce(g.overdue_count, 0) > 3 THEN 0 ELSE coalesce(g.fee, 0) END AS BIGINT) AS forecast_base,
    CAST(CASE WHEN coalesce(lg.is_legal, false) THEN 0
      ELSE coalesce(g.bonus_due, 0) + coalesce(g.special_due, 0) + coalesce(g.overdue_amount, 0) + coalesce(g.bonus_accrual, 0) END AS DECIMAL(18,4)) AS forecast_extra,
    array_to_string(list_slice(list_slice(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)), 2, len(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)))), greatest(len(list_slice(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)), 2, len(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1))))) - 2, 1), len(list_slice(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)), 2, len(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)))))), '') AS recent_notes
  FROM pop JOIN accounts a ON a.customer_id = pop.customer_id
  LEFT JOIN teams tm ON tm.team_id = a.team_id
  LEFT JOIN agr g ON g.customer_id = a.customer_id
  LEFT JOIN legal lg ON lg.customer_id = a.customer_id
  LEFT JOIN chosen_fu f ON f.customer_id = a.customer_id),
plan_rows AS (SELECT *, CAST(forecast_base + forecast_extra AS DECIMAL(18,4)) AS forecast_total FROM details)
SELECT customer_id, is_legal, overdue_count, fee, forecast_base FROM plan_rows
