WITH texts AS (SELECT log_id, received_at, message AS text FROM log_lines)
SELECT $utc_date(received_at) AS log_day,
    count(*) AS n_rows,
    count(*) FILTER (redacted != text) AS n_changed,
    coalesce(sum(strlen(redacted)), 0)::BIGINT AS n_bytes
FROM $scrubbed(log_id)
GROUP BY ALL
