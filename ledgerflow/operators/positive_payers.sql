-- Customers with a positive team receipt in August 2016.
SELECT DISTINCT customer_id FROM receipts WHERE paid_at >= TIMESTAMP '2016-08-01 00:00:00' AND paid_at < TIMESTAMP '2016-09-01 00:00:00' AND team_fee > 0
