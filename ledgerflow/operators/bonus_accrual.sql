-- Success bonus accrued per agreement, net of VAT, and its checkpoint.
WITH w AS (SELECT g.*, CAST(g.bonus_from AS DATE) AS ws, CAST(coalesce(CAST(bonus_to AS DATE), CAST(started_at AS DATE) + to_months(term_months)) AS DATE) AS we FROM agreements g),
s AS (SELECT w.agreement_id,
  coalesce(sum(CASE WHEN i.seq_no <> 0 AND CAST(i.billed_at AS DATE) BETWEEN w.ws AND w.we THEN i.paid END), 0) AS fees_paid,
  coalesce(sum(CASE WHEN CAST(date_trunc('month', i.invoiced_at) AS DATE) BETWEEN w.ws AND w.we THEN i.savings END), 0) AS savings
  FROM w LEFT JOIN instalments i ON i.agreement_id = w.agreement_id GROUP BY w.agreement_id),
t AS (SELECT w.*, s.fees_paid, s.savings FROM w JOIN s ON s.agreement_id = w.agreement_id)
SELECT t.agreement_id, CASE WHEN (t.ws IS NULL OR t.we IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END) = 0 OR (CAST((t.savings * 100 - t.fees_paid * coalesce(t.hurdle_pct, 0)) * 100000000 AS HUGEINT)) = 0) THEN NULL ELSE t.we END AS bonus_checkpoint,
  CAST(CASE WHEN (t.ws IS NULL OR t.we IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END) = 0 OR (CAST((t.savings * 100 - t.fees_paid * coalesce(t.hurdle_pct, 0)) * 100000000 AS HUGEINT)) = 0) THEN NULL WHEN (CAST((t.savings * 100 - t.fees_paid * coalesce(t.hurdle_pct, 0)) * 100000000 AS HUGEINT)) < 0 THEN 0 ELSE CAST((CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 100000000) = 0 THEN NULL ELSE sign((CAST((t.savings * 100 - t.fees_paid * coalesce(t.hurdle_pct, 0)) * 100000000 AS HUGEINT)) * CAST(((CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END)) * 10000 AS HUGEINT)) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 100000000) * ((2 * abs((CAST((t.savings * 100 - t.fees_paid * coalesce(t.hurdle_pct, 0)) * 100000000 AS HUGEINT)) * CAST(((CASE WHEN regexp_full_match(regexp_replace(trim(t.bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(t.bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END)) * 10000 AS HUGEINT)) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 100000000)) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 100000000))) END) AS DECIMAL(38,4)) / 10000 END AS DECIMAL(18,4)) AS bonus_accrual
FROM t
