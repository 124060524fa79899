-- Each digest recipient's teams on the day: the scorecard in short, and what the team's extract of the tracker holds.
WITH card AS ({{team_scorecard}}), tracker AS ({{collection_tracker}}),
extracts AS (SELECT team, count(*) FILTER (WHERE section = 'positive') AS positive_customers, count(*) FILTER (WHERE section = 'negative') AS negative_customers,
  coalesce(sum(paid_team), 0) AS paid_team, coalesce(sum(remaining), 0) AS remaining FROM tracker WHERE row_kind = 'detail' AND team IS NOT NULL GROUP BY team),
names AS (SELECT worker_id, email, unnest(string_split(digest_teams, '+')) AS team, generate_subscripts(string_split(digest_teams, '+'), 1) AS position
  FROM workers WHERE email IS NOT NULL AND digest_teams IS NOT NULL)
SELECT n.worker_id, CAST(n.position AS INTEGER) AS position, c.team_id, n.email, n.team, format('{:,}', c.collected) AS collected,
  CAST(round(100 * c.projected_attainment) AS BIGINT) || '%' AS projected_attainment,
  CASE WHEN e.team IS NOT NULL THEN 'tracker_2016-08_' || e.team END AS extract_name,
  coalesce(e.positive_customers, 0) AS positive_customers, coalesce(e.negative_customers, 0) AS negative_customers,
  CAST(coalesce(e.paid_team, 0) AS BIGINT) AS paid_team, CAST(coalesce(e.remaining, 0) AS BIGINT) AS remaining
FROM names n JOIN card c ON c.row_kind = 'team' AND c.team = n.team LEFT JOIN extracts e ON e.team = n.team
