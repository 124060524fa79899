-- Per paid month and customer, the receipts booked in a later month: count, rounded sums, longest delay.
SELECT CAST(date_trunc('month', paid_at) AS DATE) AS paid_month, customer_id, count(*) AS late_receipts,
  CAST(round(sum(team_fee)) AS BIGINT) AS late_paid_team, CAST(round(sum(collection_fee)) AS BIGINT) AS late_paid_collection,
  CAST(max(date_diff('day', CAST(paid_at AS DATE), CAST(entered_at AS DATE))) AS INTEGER) AS max_days_late
FROM receipts
WHERE paid_at IS NOT NULL AND date_trunc('month', entered_at) > date_trunc('month', paid_at)
GROUP BY 1, 2
