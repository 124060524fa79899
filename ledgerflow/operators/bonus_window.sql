-- End of each agreement bonus window and whether it has one.
SELECT agreement_id, CAST(coalesce(CAST(bonus_to AS DATE), CAST(started_at AS DATE) + to_months(term_months)) AS DATE) AS window_end, (bonus_from IS NOT NULL AND CAST(coalesce(CAST(bonus_to AS DATE), CAST(started_at AS DATE) + to_months(term_months)) AS DATE) IS NOT NULL) AS has_window FROM agreements
