-- The receipts of August 2016 by the first reason why the scorecard leaves their customer out.
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY started_at DESC NULLS LAST, agreement_id DESC) AS rn
  FROM agreements) WHERE rn = 1),
m AS (SELECT * FROM receipts WHERE paid_at >= TIMESTAMP '2016-08-01 00:00:00' AND paid_at < TIMESTAMP '2016-09-01 00:00:00'),
fallback AS (SELECT customer_id, team_id FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY paid_at DESC, receipt_id DESC) AS rn
  FROM m WHERE team_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT customer_id, count(*) AS receipts, count(*) - count(DISTINCT receipt_id) AS repeats, sum(team_fee) AS team_fee,
    sum(collection_fee) AS collection_fee, round(sum(team_fee)) AS paid_team, round(sum(collection_fee)) AS paid_collection FROM m GROUP BY customer_id),
o AS (SELECT c.*, CASE WHEN a.customer_id IS NULL THEN 'unknown_customer'
    WHEN NOT coalesce(a.status <> 2 OR (a.status = 2 AND l.finished = false), false) THEN 'not_tracked'
    WHEN c.paid_team < 0 THEN 'net_refund'
    WHEN coalesce(coalesce(a.team_id, f.team_id) NOT IN (SELECT team_id FROM teams WHERE team <> 'general'), true) THEN 'other_team'
    WHEN coalesce(k.label NOT IN ('success', 'consulting', 'project'), true) THEN 'other_kind' ELSE 'scored' END AS outcome
  FROM c LEFT JOIN accounts a USING (customer_id) LEFT JOIN latest l USING (customer_id) LEFT JOIN fallback f USING (customer_id)
  LEFT JOIN codes k ON k.domain = 'agreement_kind' AND k.code = l.kind_id)
SELECT outcome, count(*) AS customers, CAST(sum(receipts) AS BIGINT) AS receipts, CAST(sum(repeats) AS BIGINT) AS repeats,
  CAST(coalesce(sum(team_fee), 0) AS DECIMAL(18,4)) AS team_fee, CAST(coalesce(sum(collection_fee), 0) AS DECIMAL(18,4)) AS collection_fee,
  CAST(coalesce(sum(paid_team), 0) AS BIGINT) AS reported_team, CAST(coalesce(sum(paid_collection), 0) AS BIGINT) AS reported_collection
FROM o GROUP BY outcome
