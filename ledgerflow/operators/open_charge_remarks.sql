-- Remarks of open one-off lines per agreement, in line order.
SELECT agreement_id, string_agg(remark, ', ' ORDER BY instalment_id) AS remarks FROM instalments
WHERE seq_no = 0 AND amount - paid > 0 AND remark IS NOT NULL GROUP BY agreement_id
