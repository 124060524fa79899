-- Each commented feedback row matched to one customer by exact name, else by a unique case-insensitive substring.
WITH r AS (SELECT row_number() OVER () AS k, row_id, customer_name FROM feedback
  WHERE worker_comment IS NOT NULL OR manager_comment IS NOT NULL),
ex AS (SELECT r.k, count(a.customer_id) AS n, min(a.customer_id) AS id
  FROM r LEFT JOIN accounts a ON length(r.customer_name) > 0 AND a.customer_name = r.customer_name GROUP BY r.k),
sb AS (SELECT r.k, count(DISTINCT a.customer_id) AS n, min(a.customer_id) AS id
  FROM r LEFT JOIN accounts a ON length(r.customer_name) > 0 AND contains(lower(a.customer_name), lower(r.customer_name)) GROUP BY r.k)
SELECT r.row_id,
  CASE WHEN ex.n = 1 THEN ex.id WHEN ex.n = 0 AND sb.n = 1 THEN sb.id END AS customer_id,
  CASE WHEN ex.n = 1 THEN 'exact' WHEN ex.n > 1 THEN 'ambiguous' WHEN sb.n = 1 THEN 'substring' WHEN sb.n > 1 THEN 'ambiguous'
    ELSE 'unmatched' END AS match_status
FROM r JOIN ex ON ex.k = r.k JOIN sb ON sb.k = r.k
