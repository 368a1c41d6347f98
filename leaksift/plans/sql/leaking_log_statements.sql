WITH texts AS (SELECT DISTINCT log_id, message AS text FROM log_lines),
templates AS (
    SELECT log_id, regexp_replace(blanked, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS template FROM $scrubbed(log_id)
)
SELECT template, count(DISTINCT log_id) AS n_lines, count(DISTINCT service) AS n_services,
    count(DISTINCT secret) AS n_secrets, max(received_at) AS last_received
FROM templates JOIN $log_findings() USING (log_id)
GROUP BY template
