-- The last twenty rows of the log.
FROM run_log ORDER BY run_id DESC LIMIT 20
