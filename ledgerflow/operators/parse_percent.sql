-- The bonus rate text read as a percent number.
SELECT agreement_id, bonus_rate, (CASE WHEN regexp_full_match(regexp_replace(trim(bonus_rate), '\s*%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(trim(bonus_rate), '\s*%$', '') AS DECIMAL(9,4)) END) AS rate FROM agreements
