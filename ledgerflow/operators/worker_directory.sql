-- Active workers with an e-mail address.
SELECT worker_id, first_name || ' ' || last_name AS full_name, email FROM workers WHERE active = true AND email IS NOT NULL
