-- When each billing line becomes overdue.
SELECT i.instalment_id, (CASE WHEN coalesce(g.eom_terms, false) THEN CAST(last_day(i.billed_at) AS TIMESTAMP) ELSE i.billed_at END) + to_days(g.credit_days + 1) AS credit_deadline FROM instalments i JOIN agreements g ON g.agreement_id = i.agreement_id
