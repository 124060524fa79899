-- Agreements with open charges and remarks, blanks as 0 and empty text.
WITH t AS (SELECT agreement_id,
  sum(CASE WHEN seq_no = 0 AND amount - paid > 0 AND contains(lower(remark), 'bonus') THEN amount - paid END) AS bonus_due,
  sum(CASE WHEN seq_no = 0 AND amount - paid > 0 AND remark IS NOT NULL AND NOT contains(lower(remark), 'bonus') THEN amount - paid END) AS special_due,
  string_agg(CASE WHEN seq_no = 0 AND amount - paid > 0 THEN remark END, ', ' ORDER BY instalment_id) AS remarks
  FROM instalments GROUP BY agreement_id)
SELECT g.agreement_id, CAST(coalesce(g.monthly_fee, 0) AS DECIMAL(18,4)) AS monthly_fee,
  CAST(coalesce(t.bonus_due, 0) AS DECIMAL(18,4)) AS bonus_due, CAST(coalesce(t.special_due, 0) AS DECIMAL(18,4)) AS special_due,
  coalesce(t.remarks, '') AS remarks
FROM agreements g LEFT JOIN t ON t.agreement_id = g.agreement_id
