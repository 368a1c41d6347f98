SELECT log_id, entry_id, bool_or(found.secret IS NOT NULL) AS detected
FROM (
    SELECT log_id, entry_id, secret_value AS secret
    FROM log_lines JOIN vault_entries ON length(secret_value) > 8 AND contains(message, secret_value)
)
LEFT JOIN $log_findings() AS found USING (log_id, secret)
GROUP BY ALL
