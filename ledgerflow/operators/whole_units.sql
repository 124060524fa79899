-- Team fees truncated and rounded to whole units.
SELECT receipt_id, team_fee, CAST(trunc(team_fee) AS BIGINT) AS truncated, CAST(round(team_fee) AS BIGINT) AS rounded FROM receipts
