-- Open one-off balances per agreement, bonus and special.
SELECT agreement_id,
  CAST(coalesce(sum(CASE WHEN seq_no = 0 AND amount - paid > 0 AND contains(lower(remark), 'bonus') THEN amount - paid END), 0) AS DECIMAL(18,4)) AS bonus_due,
  CAST(coalesce(sum(CASE WHEN seq_no = 0 AND amount - paid > 0 AND remark IS NOT NULL AND NOT contains(lower(remark), 'bonus') THEN amount - paid END), 0) AS DECIMAL(18,4)) AS special_due
FROM instalments GROUP BY agreement_id
