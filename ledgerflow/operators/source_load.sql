-- Rows read, usable and set aside per source table.
SELECT 'teams' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (team_id IS NULL)) AS good_rows, count(*) FILTER (WHERE team_id IS NULL) AS bad_rows FROM teams
UNION ALL
SELECT 'codes' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (code IS NULL)) AS good_rows, count(*) FILTER (WHERE code IS NULL) AS bad_rows FROM codes
UNION ALL
SELECT 'vat_rates' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (rate_id IS NULL)) AS good_rows, count(*) FILTER (WHERE rate_id IS NULL) AS bad_rows FROM vat_rates
UNION ALL
SELECT 'monthly_targets' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (year IS NULL OR month IS NULL)) AS good_rows, count(*) FILTER (WHERE year IS NULL OR month IS NULL) AS bad_rows FROM monthly_targets
UNION ALL
SELECT 'workers' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (worker_id IS NULL)) AS good_rows, count(*) FILTER (WHERE worker_id IS NULL) AS bad_rows FROM workers
UNION ALL
SELECT 'accounts' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (customer_id IS NULL)) AS good_rows, count(*) FILTER (WHERE customer_id IS NULL) AS bad_rows FROM accounts
UNION ALL
SELECT 'agreements' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (agreement_id IS NULL)) AS good_rows, count(*) FILTER (WHERE agreement_id IS NULL) AS bad_rows FROM agreements
UNION ALL
SELECT 'instalments' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (instalment_id IS NULL OR agreement_id IS NULL)) AS good_rows, count(*) FILTER (WHERE instalment_id IS NULL OR agreement_id IS NULL) AS bad_rows FROM instalments
UNION ALL
SELECT 'receipts' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (receipt_id IS NULL OR customer_id IS NULL)) AS good_rows, count(*) FILTER (WHERE receipt_id IS NULL OR customer_id IS NULL) AS bad_rows FROM receipts
UNION ALL
SELECT 'follow_ups' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (customer_id IS NULL)) AS good_rows, count(*) FILTER (WHERE customer_id IS NULL) AS bad_rows FROM follow_ups
UNION ALL
SELECT 'legal_cases' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (customer_id IS NULL)) AS good_rows, count(*) FILTER (WHERE customer_id IS NULL) AS bad_rows FROM legal_cases
UNION ALL
SELECT 'feedback' AS table_name, count(*) AS rows, count(*) FILTER (WHERE NOT (row_id IS NULL)) AS good_rows, count(*) FILTER (WHERE row_id IS NULL) AS bad_rows FROM feedback
