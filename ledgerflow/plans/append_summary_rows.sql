-- Scorecard team and summary rows aligned by column name, August 2016.
WITH c AS (WITH latest AS (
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
plan_rows AS (SELECT *, CAST(forecast_base + forecast_extra AS DECIMAL(18,4)) AS forecast_total FROM details),
mrec AS (SELECT * FROM receipts WHERE paid_at >= TIMESTAMP '2016-08-01 00:00:00' AND paid_at < TIMESTAMP '2016-09-01 00:00:00'),
rtot AS (SELECT customer_id, CAST(round(sum(team_fee)) AS BIGINT) AS paid_team, CAST(round(sum(collection_fee)) AS BIGINT) AS paid_collection
  FROM mrec GROUP BY customer_id),
rteam AS (SELECT customer_id, team_id AS receipt_team_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY paid_at DESC, receipt_id DESC) AS rn FROM mrec WHERE team_id IS NOT NULL) WHERE rn = 1),
tpop AS (
  SELECT a.customer_id FROM accounts a JOIN latest l ON l.customer_id = a.customer_id WHERE a.status = 2 AND l.finished = false
  UNION ALL
  SELECT customer_id FROM accounts WHERE status <> 2 AND customer_id IN (SELECT customer_id FROM mrec)),
tdet AS (
  SELECT CASE WHEN r.paid_team < 0 THEN 'negative' ELSE 'positive' END AS section, 'detail' AS row_kind,
    coalesce(a.team_id, rt.receipt_team_id) AS team_id, tm.team, a.customer_id, a.customer_name, k.label AS kind,
    coalesce(lg.is_legal, false) AS is_legal,
    CAST(round(CASE WHEN l.currency = 'USD' THEN coalesce(l.monthly_fee, 0) * 4 ELSE coalesce(l.monthly_fee, 0) END) AS BIGINT) AS fee,
    CAST(round(p.forecast_total) AS BIGINT) AS forecast,
    r.paid_team,
    CAST(greatest(coalesce(CAST(round(p.forecast_total) AS BIGINT), 0) - coalesce(r.paid_team, 0), 0) AS BIGINT) AS remaining,
    r.paid_collection,
    array_to_string(list_slice(list_slice(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)), 2, len(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)))), greatest(len(list_slice(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)), 2, len(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1))))) - 2, 1), len(list_slice(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)), 2, len(string_split(regexp_replace(coalesce(f.notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)))))), '') AS recent_notes,
    p.remarks,
    CAST(f.follow_up_at AS DATE) AS action_date,
    m.label AS payment_method,
    CAST(NULL AS VARCHAR) AS worker_comment, CAST(NULL AS VARCHAR) AS manager_comment
  FROM tpop JOIN accounts a ON a.customer_id = tpop.customer_id
  LEFT JOIN rtot r ON r.customer_id = a.customer_id
  LEFT JOIN rteam rt ON rt.customer_id = a.customer_id
  LEFT JOIN teams tm ON tm.team_id = coalesce(a.team_id, rt.receipt_team_id)
  LEFT JOIN latest l ON l.customer_id = a.customer_id
  LEFT JOIN codes k ON k.domain = 'agreement_kind' AND k.code = l.kind_id
  LEFT JOIN codes m ON m.domain = 'payment_method' AND m.code = l.method_id
  LEFT JOIN legal lg ON lg.customer_id = a.customer_id
  LEFT JOIN chosen_fu f ON f.customer_id = a.customer_id
  LEFT JOIN plan_rows p ON p.customer_id = a.customer_id),
rteams AS (SELECT * FROM teams WHERE team <> 'general'),
bykind AS (SELECT team_id, CAST(coalesce(sum(CASE WHEN kind = 'success' THEN paid_team END), 0) AS BIGINT) AS collected_success, CAST(coalesce(sum(CASE WHEN kind = 'consulting' THEN paid_team END), 0) AS BIGINT) AS collected_consulting, CAST(coalesce(sum(CASE WHEN kind = 'project' THEN paid_team END), 0) AS BIGINT) AS collected_project FROM tdet WHERE row_kind = 'detail' AND section = 'positive' GROUP BY team_id),
mt AS (SELECT * FROM monthly_targets WHERE year = 2016 AND month = 8 LIMIT 1),
tgt AS (SELECT t.team_id, CAST(CASE t.target_slot WHEN 1 THEN mt.target_1 WHEN 2 THEN mt.target_2 WHEN 3 THEN mt.target_3 WHEN 4 THEN mt.target_4 WHEN 5 THEN mt.target_5 WHEN 6 THEN mt.target_6 WHEN 7 THEN mt.target_7 WHEN 8 THEN mt.target_8 WHEN 10 THEN mt.target_10 END AS DECIMAL(18,4)) AS target FROM teams t LEFT JOIN mt ON true),
due AS (SELECT f.* , a.team_id FROM follow_ups f JOIN accounts a ON a.customer_id = f.customer_id
  WHERE f.follow_up_at >= TIMESTAMP '2016-08-01 00:00:00' AND f.follow_up_at < TIMESTAMP '2016-09-01 00:00:00'
    AND a.team_id IN (SELECT team_id FROM teams) AND a.customer_id IN (SELECT customer_id FROM agreements)),
expected AS (SELECT team_id,
    CAST(CASE WHEN count(expected_collection) = 0 THEN NULL ELSE (CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 10000) = 0 THEN NULL ELSE sign(CAST((sum(expected_collection)) * 10000 AS HUGEINT) * 10000) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 10000) * ((2 * abs(CAST((sum(expected_collection)) * 10000 AS HUGEINT) * 10000) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 10000)) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 10000))) END) END AS BIGINT) AS expected_collection,
    CAST(CASE WHEN count(expected_team) = 0 THEN NULL ELSE (CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 10000) = 0 THEN NULL ELSE sign(CAST((sum(expected_team)) * 10000 AS HUGEINT) * 10000) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 10000) * ((2 * abs(CAST((sum(expected_team)) * 10000 AS HUGEINT) * 10000) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 10000)) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1) * 10000))) END) END AS BIGINT) AS expected_team
  FROM due GROUP BY team_id),
trows AS (
  SELECT 'team' AS row_kind, r.team_id, r.team,
    coalesce(b.collected_success, 0) AS collected_success, coalesce(b.collected_consulting, 0) AS collected_consulting, coalesce(b.collected_project, 0) AS collected_project,
    CAST(coalesce(b.collected_success, 0) + coalesce(b.collected_consulting, 0) + coalesce(b.collected_project, 0) AS BIGINT) AS collected,
    e.expected_collection, e.expected_team,
    CAST(coalesce(b.collected_success, 0) + coalesce(b.collected_consulting, 0) + coalesce(b.collected_project, 0) + coalesce(e.expected_team, 0) AS BIGINT) AS projected,
    CAST(coalesce(g.target, 0) AS DECIMAL(18,4)) AS target
  FROM rteams r LEFT JOIN bykind b ON b.team_id = r.team_id LEFT JOIN expected e ON e.team_id = r.team_id
  LEFT JOIN tgt g ON g.team_id = r.team_id),
impl AS (SELECT 'implementation' AS row_kind, CAST(NULL AS INTEGER) AS team_id, CAST(NULL AS VARCHAR) AS team,
    CAST(coalesce(sum(collected_success), 0) AS BIGINT) AS collected_success, CAST(coalesce(sum(collected_consulting), 0) AS BIGINT) AS collected_consulting, CAST(coalesce(sum(collected_project), 0) AS BIGINT) AS collected_project,
    CAST(coalesce(sum(collected), 0) AS BIGINT) AS collected,
    CAST(coalesce(sum(expected_collection), 0) AS BIGINT) AS expected_collection,
    CAST(coalesce(sum(expected_team), 0) AS BIGINT) AS expected_team,
    CAST(coalesce(sum(projected), 0) AS BIGINT) AS projected,
    CAST(coalesce(sum(target), 0) AS DECIMAL(18,4)) AS target
  FROM trows WHERE team_id IN (SELECT team_id FROM teams WHERE in_implementation)),
dk AS (SELECT CAST(coalesce(sum(CASE WHEN kind = 'success' THEN paid_collection END), 0) AS BIGINT) AS collected_success, CAST(coalesce(sum(CASE WHEN kind = 'consulting' THEN paid_collection END), 0) AS BIGINT) AS collected_consulting, CAST(coalesce(sum(CASE WHEN kind = 'project' THEN paid_collection END), 0) AS BIGINT) AS collected_project FROM tdet WHERE row_kind = 'detail' AND section = 'positive' AND team_id IN (SELECT team_id FROM rteams)),
dept AS (SELECT 'collections' AS row_kind, CAST(NULL AS INTEGER) AS team_id, CAST(NULL AS VARCHAR) AS team,
    collected_success, collected_consulting, collected_project, CAST(collected_success + collected_consulting + collected_project AS BIGINT) AS collected,
    x.expected_collection, x.expected_team, x.projected, x.target
  FROM dk, (SELECT CAST(coalesce(sum(expected_collection), 0) AS BIGINT) AS expected_collection,
      CAST(coalesce(sum(expected_team), 0) AS BIGINT) AS expected_team,
      CAST(coalesce(sum(projected), 0) AS BIGINT) AS projected,
      CAST(coalesce(sum(target), 0) AS DECIMAL(18,4)) AS target FROM trows) x),
card AS (SELECT * FROM trows UNION ALL SELECT * FROM impl UNION ALL SELECT * FROM dept)
SELECT row_kind, team_id, team, collected_success, collected_consulting, collected_project, collected, expected_collection, expected_team, projected, target, CAST(CASE WHEN target > 0 THEN CAST((CASE WHEN (CAST((target) * 10000 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(collected AS HUGEINT) * 100000000) * sign(CAST((target) * 10000 AS HUGEINT)) * ((2 * abs(CAST(collected AS HUGEINT) * 100000000) + abs(CAST((target) * 10000 AS HUGEINT))) // (2 * abs(CAST((target) * 10000 AS HUGEINT)))) END) AS DECIMAL(38,4)) / 10000 ELSE 0 END AS DECIMAL(9,4)) AS attainment, CAST(CASE WHEN target > 0 THEN CAST((CASE WHEN (CAST((target) * 10000 AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST(projected AS HUGEINT) * 100000000) * sign(CAST((target) * 10000 AS HUGEINT)) * ((2 * abs(CAST(projected AS HUGEINT) * 100000000) + abs(CAST((target) * 10000 AS HUGEINT))) // (2 * abs(CAST((target) * 10000 AS HUGEINT)))) END) AS DECIMAL(38,4)) / 10000 ELSE 0 END AS DECIMAL(9,4)) AS projected_attainment FROM card
)
SELECT row_kind, CASE WHEN row_kind = 'team' THEN team_id END AS team_id, collected, projected, target FROM c
