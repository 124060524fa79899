-- Billed amounts net of the current VAT rate, to 4 decimals.
SELECT instalment_id, CAST(CAST((CASE WHEN ((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) = 0 THEN NULL ELSE sign(CAST((amount) * 10000 AS HUGEINT) * 10000) * sign((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)) * ((2 * abs(CAST((amount) * 10000 AS HUGEINT) * 10000) + abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1))) // (2 * abs((SELECT CAST((1 + rate) * 10000 AS HUGEINT) FROM vat_rates ORDER BY rate_id DESC LIMIT 1)))) END) AS DECIMAL(38,4)) / 10000 AS DECIMAL(18,4)) AS net FROM instalments
