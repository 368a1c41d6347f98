-- Copies of a line count once.
WITH texts AS (SELECT DISTINCT log_id, logged_at, received_at, service, message AS text FROM log_lines)
SELECT * FROM $findings()
