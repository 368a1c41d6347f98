WITH texts AS (SELECT DISTINCT log_id, message AS text FROM log_lines)
SELECT log_id, logged_at, service, redacted AS message, n_findings FROM log_lines JOIN $scrubbed(log_id) USING (log_id)
