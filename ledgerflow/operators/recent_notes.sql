-- The last three dated entries of each customer note log.
WITH chosen_fu AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY follow_up_at DESC NULLS LAST, notes DESC NULLS LAST) AS rn
    FROM follow_ups) WHERE rn = 1)
SELECT customer_id, array_to_string(list_slice(list_slice(string_split(regexp_replace(coalesce(notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)), 2, len(string_split(regexp_replace(coalesce(notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)))), greatest(len(list_slice(string_split(regexp_replace(coalesce(notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)), 2, len(string_split(regexp_replace(coalesce(notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1))))) - 2, 1), len(list_slice(string_split(regexp_replace(coalesce(notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)), 2, len(string_split(regexp_replace(coalesce(notes, ''), '(\d{2}[/-]\d{2}[/-]\d{2,4})', chr(1) || '\1', 'g'), chr(1)))))), '') AS recent_notes FROM chosen_fu
