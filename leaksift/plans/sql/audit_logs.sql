SELECT log_id, $utc_date(received_at) AS log_day, service, rule_id, provider, category, match_redacted, start_offset,
    confidence
FROM $log_findings()
WHERE confidence >= 0.9
