-- Contacts dated in the note logs, how many a payment followed within 30 days, and fees received after one and otherwise.
WITH marks AS (
  SELECT customer_id, string_split_regex(unnest(regexp_extract_all(notes, '\d{2}[/-]\d{2}[/-]\d{2,4}')), '[/-]') AS part FROM follow_ups),
contacts AS (
  SELECT DISTINCT customer_id, day FROM (
    SELECT customer_id, TRY_CAST((CASE len(part[3]) WHEN 2 THEN '20' || part[3] WHEN 4 THEN part[3] END) || '-' || part[2] || '-' || part[1] AS DATE) AS day
    FROM marks) WHERE day IS NOT NULL),
paid AS (
  SELECT r.customer_id, CAST(r.paid_at AS DATE) AS day, r.team_fee, c.day AS contact
  FROM (SELECT *, CAST(paid_at AS DATE) AS paid_on FROM receipts WHERE paid_at IS NOT NULL) r
  ASOF LEFT JOIN contacts c ON c.customer_id = r.customer_id AND r.paid_on >= c.day),
followed AS (SELECT * REPLACE (CASE WHEN day - contact <= 30 THEN contact END AS contact) FROM paid),
entries AS (
  SELECT customer_id, day, 1 AS contact,
    CAST((customer_id, day) IN (SELECT (customer_id, contact) FROM followed WHERE contact IS NOT NULL AND team_fee > 0) AS INTEGER) AS answered,
    0 AS after, 0 AS otherwise FROM contacts
  UNION ALL
  SELECT customer_id, day, 0, 0, CASE WHEN contact IS NOT NULL THEN team_fee END, CASE WHEN contact IS NULL THEN team_fee END FROM followed)
SELECT a.team_id, CAST(date_trunc('month', e.day) AS DATE) AS month, CAST(sum(contact) AS BIGINT) AS contacts, CAST(sum(answered) AS BIGINT) AS answered,
  CAST(coalesce(sum(after), 0) AS DECIMAL(18,4)) AS paid_after, CAST(coalesce(sum(otherwise), 0) AS DECIMAL(18,4)) AS paid_otherwise
FROM entries e LEFT JOIN accounts a ON a.customer_id = e.customer_id GROUP BY ALL
