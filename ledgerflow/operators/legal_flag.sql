-- Whether each customer has an unfinished legal case.
SELECT a.customer_id, coalesce(bool_or(l.finished = false), false) AS is_legal FROM accounts a LEFT JOIN legal_cases l ON l.customer_id = a.customer_id GROUP BY a.customer_id
