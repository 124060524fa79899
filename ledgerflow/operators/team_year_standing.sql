-- Every team and month: what the scorecard of that month counts, its target, and both summed since January.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC NULLS LAST, agreement_id DESC) AS rn
  FROM agreements) WHERE rn = 1),
paid AS (SELECT *, CAST(date_trunc('month', paid_at) AS DATE) AS month FROM receipts WHERE paid_at IS NOT NULL),
totals AS (SELECT customer_id, month, CAST(round(sum(team_fee)) AS BIGINT) AS paid_team FROM paid GROUP BY ALL),
fallback AS (SELECT customer_id, month, team_id FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, month ORDER BY paid_at DESC, receipt_id DESC) AS rn
  FROM paid WHERE team_id IS NOT NULL) WHERE rn = 1),
counted AS (SELECT t.month, coalesce(a.team_id, f.team_id) AS team_id, sum(t.paid_team) AS collected
  FROM totals t JOIN accounts a USING (customer_id) LEFT JOIN latest l USING (customer_id) LEFT JOIN fallback f USING (customer_id, month)
  JOIN codes k ON k.domain = 'agreement_kind' AND k.code = l.kind_id AND k.label IN ('success', 'consulting', 'project')
  WHERE (a.status <> 2 OR (a.status = 2 AND l.finished = false)) AND t.paid_team >= 0 GROUP BY ALL),
months AS (SELECT make_date(year, month, 1) AS month FROM monthly_targets UNION SELECT month FROM paid),
targets AS (SELECT DISTINCT make_date(m.year, m.month, 1) AS month, t.team_id, CASE t.target_slot WHEN 1 THEN target_1 WHEN 2 THEN target_2
  WHEN 3 THEN target_3 WHEN 4 THEN target_4 WHEN 5 THEN target_5 WHEN 6 THEN target_6 WHEN 7 THEN target_7 WHEN 8 THEN target_8
  WHEN 10 THEN target_10 END AS target FROM monthly_targets m, teams t),
r AS (SELECT t.team_id, m.month, CAST(coalesce(c.collected, 0) AS BIGINT) AS collected, coalesce(g.target, 0) AS target
  FROM months m, teams t LEFT JOIN counted c ON c.month = m.month AND c.team_id = t.team_id
  LEFT JOIN targets g ON g.month = m.month AND g.team_id = t.team_id WHERE t.team <> 'general'),
s AS (SELECT *, sum(collected) OVER w AS collected_year, sum(target) OVER w AS target_year
  FROM r WINDOW w AS (PARTITION BY team_id, year(month) ORDER BY month))
SELECT team_id, month, collected, target, CAST(collected_year AS BIGINT) AS collected_year, target_year,
  CAST(CASE WHEN target_year > 0 THEN (2 * CAST(collected_year AS HUGEINT) * 100000000 + CAST(target_year * 10000 AS HUGEINT))
    // (2 * CAST(target_year * 10000 AS HUGEINT)) / 10000.0 ELSE 0 END AS DECIMAL(18,4)) AS attainment_year
FROM s
