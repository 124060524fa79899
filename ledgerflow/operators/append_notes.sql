-- The note lines each commented row adds on 2016-08-20.
SELECT row_id, CASE WHEN worker_comment IS NOT NULL THEN chr(10) || '20/08/2016' || ' - ' || coalesce(worker, '') || ' : ' || worker_comment ELSE '' END || CASE WHEN manager_comment IS NOT NULL THEN chr(10) || '20/08/2016' || ' - ' || coalesce(manager, '') || ' : ' || manager_comment ELSE '' END AS appended FROM feedback WHERE worker_comment IS NOT NULL OR manager_comment IS NOT NULL
