-- Overdue monthly fee lines per agreement at 2016-08-15: count and face amount.
SELECT i.agreement_id, count(*) FILTER (WHERE i.seq_no > 0 AND i.paid IS NOT NULL AND i.amount - i.paid > 0 AND i.paid_at IS NULL AND TIMESTAMP '2016-08-15 00:00:00' > (CASE WHEN coalesce(g.eom_terms, false) THEN CAST(last_day(i.billed_at) AS TIMESTAMP) ELSE i.billed_at END) + to_days(g.credit_days + 1)) AS overdue_count,
  CAST(coalesce(sum(CASE WHEN i.seq_no > 0 AND i.paid IS NOT NULL AND i.amount - i.paid > 0 AND i.paid_at IS NULL AND TIMESTAMP '2016-08-15 00:00:00' > (CASE WHEN coalesce(g.eom_terms, false) THEN CAST(last_day(i.billed_at) AS TIMESTAMP) ELSE i.billed_at END) + to_days(g.credit_days + 1) THEN i.amount END), 0) AS DECIMAL(18,4)) AS overdue_amount
FROM instalments i JOIN agreements g ON g.agreement_id = i.agreement_id GROUP BY i.agreement_id
