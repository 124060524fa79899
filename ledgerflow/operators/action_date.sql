-- The date of each customer chosen follow-up.
WITH chosen_fu AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY follow_up_at DESC NULLS LAST, notes DESC NULLS LAST) AS rn
    FROM follow_ups) WHERE rn = 1)
SELECT customer_id, CAST(follow_up_at AS DATE) AS action_date FROM chosen_fu
