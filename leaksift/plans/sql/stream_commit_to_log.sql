WITH texts AS (SELECT commit_id, committed_at, message AS text FROM commit_messages)
SELECT DISTINCT commit_id, log_id, fingerprint, (epoch_us(logged_at) - epoch_us(committed_at)) // 1000000 AS lag_seconds
FROM $findings() JOIN $log_findings() USING (fingerprint)
WHERE epoch_us(logged_at) - epoch_us(committed_at) BETWEEN 0 AND 86400e6
