-- Receipts booked in a later month than the one they were paid in.
SELECT receipt_id, customer_id, CAST(date_trunc('month', paid_at) AS DATE) AS paid_month, entered_at,
  CAST(date_diff('day', CAST(paid_at AS DATE), CAST(entered_at AS DATE)) AS INTEGER) AS days_late, team_fee
FROM receipts WHERE paid_at IS NOT NULL AND date_trunc('month', entered_at) > date_trunc('month', paid_at)
