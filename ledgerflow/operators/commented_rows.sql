-- Feedback rows with a worker or manager comment.
SELECT * FROM feedback WHERE worker_comment IS NOT NULL OR manager_comment IS NOT NULL
