-- Per team, August 2016 expected follow-up amounts net of VAT.
SELECT a.team_id,
  CAST(CASE WHEN count(f.expected_collection) = 0 THEN NULL ELSE (CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) = 0 THEN NULL ELSE sign(CAST((sum(f.expected_collection)) * 10000 AS HUGEINT)) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) * ((2 * abs(CAST((sum(f.expected_collection)) * 10000 AS HUGEINT)) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1))) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)))) END) END AS BIGINT) AS expected_collection,
  CAST(CASE WHEN count(f.expected_team) = 0 THEN NULL ELSE (CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) = 0 THEN NULL ELSE sign(CAST((sum(f.expected_team)) * 10000 AS HUGEINT)) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) * ((2 * abs(CAST((sum(f.expected_team)) * 10000 AS HUGEINT)) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1))) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)))) END) END AS BIGINT) AS expected_team
FROM follow_ups f JOIN accounts a ON a.customer_id = f.customer_id
WHERE f.follow_up_at >= TIMESTAMP '2016-08-01 00:00:00' AND f.follow_up_at < TIMESTAMP '2016-09-01 00:00:00'
  AND a.team_id IN (SELECT team_id FROM teams) AND a.customer_id IN (SELECT customer_id FROM agreements)
GROUP BY a.team_id
