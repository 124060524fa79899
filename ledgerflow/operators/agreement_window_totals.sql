-- Every billing line with its agreement open-charge and overdue totals, August 2016.
WITH t AS (SELECT i.agreement_id,
  CAST(coalesce(sum(CASE WHEN i.seq_no = 0 AND i.amount - i.paid > 0 AND contains(lower(i.remark), 'bonus') THEN i.amount - i.paid END), 0) AS DECIMAL(18,4)) AS bonus_due,
  CAST(coalesce(sum(CASE WHEN i.seq_no = 0 AND i.amount - i.paid > 0 AND i.remark IS NOT NULL AND NOT contains(lower(i.remark), 'bonus') THEN i.amount - i.paid END), 0) AS DECIMAL(18,4)) AS special_due,
  count(*) FILTER (WHERE i.seq_no > 0 AND i.paid IS NOT NULL AND i.amount - i.paid > 0 AND i.paid_at IS NULL AND TIMESTAMP '2016-08-15 00:00:00' > (CASE WHEN coalesce(g.eom_terms, false) THEN CAST(last_day(i.billed_at) AS TIMESTAMP) ELSE i.billed_at END) + to_days(g.credit_days + 1)) AS overdue_count,
  CAST(coalesce(sum(CASE WHEN i.seq_no > 0 AND i.paid IS NOT NULL AND i.amount - i.paid > 0 AND i.paid_at IS NULL AND TIMESTAMP '2016-08-15 00:00:00' > (CASE WHEN coalesce(g.eom_terms, false) THEN CAST(last_day(i.billed_at) AS TIMESTAMP) ELSE i.billed_at END) + to_days(g.credit_days + 1) THEN i.amount END), 0) AS DECIMAL(18,4)) AS overdue_amount
  FROM instalments i JOIN agreements g ON g.agreement_id = i.agreement_id GROUP BY i.agreement_id)
SELECT i.instalment_id, i.agreement_id, t.bonus_due, t.special_due, t.overdue_count, t.overdue_amount
FROM instalments i JOIN t ON t.agreement_id = i.agreement_id
