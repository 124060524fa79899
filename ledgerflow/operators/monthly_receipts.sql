-- Per customer, August 2016 team and collection fees in whole units.
SELECT customer_id, CAST(round(sum(team_fee)) AS BIGINT) AS paid_team, CAST(round(sum(collection_fee)) AS BIGINT) AS paid_collection FROM receipts WHERE paid_at >= TIMESTAMP '2016-08-01 00:00:00' AND paid_at < TIMESTAMP '2016-09-01 00:00:00' GROUP BY customer_id
