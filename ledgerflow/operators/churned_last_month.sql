-- Inactive customers closed in July 2016.
SELECT customer_id, closed_on FROM accounts WHERE status <> 2 AND closed_on BETWEEN DATE '2016-07-01' AND DATE '2016-07-31'
