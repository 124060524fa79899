-- The rate row with the greatest id.
SELECT rate_id, rate FROM vat_rates ORDER BY rate_id DESC LIMIT 1
