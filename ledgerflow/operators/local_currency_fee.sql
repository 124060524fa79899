-- Monthly fee in local currency.
SELECT agreement_id, CAST(CASE WHEN currency = 'USD' THEN coalesce(monthly_fee, 0) * 4 ELSE coalesce(monthly_fee, 0) END AS DECIMAL(18,4)) AS fee FROM agreements
