-- Fees paid and savings inside each agreement bonus window.
WITH w AS (SELECT agreement_id, CAST(bonus_from AS DATE) AS ws, CAST(coalesce(CAST(bonus_to AS DATE), CAST(started_at AS DATE) + to_months(term_months)) AS DATE) AS we FROM agreements WHERE bonus_from IS NOT NULL AND CAST(coalesce(CAST(bonus_to AS DATE), CAST(started_at AS DATE) + to_months(term_months)) AS DATE) IS NOT NULL)
SELECT w.agreement_id, w.ws AS window_start, w.we AS window_end,
  CAST(coalesce(sum(CASE WHEN i.seq_no <> 0 AND CAST(i.billed_at AS DATE) BETWEEN w.ws AND w.we THEN i.paid END), 0) AS DECIMAL(18,4)) AS fees_paid,
  CAST(coalesce(sum(CASE WHEN CAST(date_trunc('month', i.invoiced_at) AS DATE) BETWEEN w.ws AND w.we THEN i.savings END), 0) AS DECIMAL(18,4)) AS savings
FROM w LEFT JOIN instalments i ON i.agreement_id = w.agreement_id GROUP BY w.agreement_id, w.ws, w.we
