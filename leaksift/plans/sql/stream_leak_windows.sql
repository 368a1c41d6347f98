SELECT to_timestamp(floor(epoch_us(logged_at) / 3600e6) * 3600) AS window_start, service, rule_id,
    count(*) AS n_findings, count(DISTINCT log_id) AS n_lines
FROM $log_findings()
WHERE epoch_us(received_at) - epoch_us(logged_at) <= 3600e6
GROUP BY ALL
