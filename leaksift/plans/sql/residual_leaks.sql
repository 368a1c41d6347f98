WITH texts AS (SELECT DISTINCT log_id, service, message AS text FROM log_lines),
known AS MATERIALIZED (SELECT DISTINCT secret, fingerprint FROM $findings()),
scrubbed AS MATERIALIZED (SELECT log_id, service, redacted FROM $scrubbed(log_id))
SELECT log_id, fingerprint, service FROM scrubbed JOIN known ON contains(redacted, secret)
