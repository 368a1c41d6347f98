WITH texts AS (SELECT * FROM $all_texts() WHERE source NOT IN ('source_files', 'documents'))
SELECT fingerprint, masked,
    first(rule_id ORDER BY confidence DESC, rule_id) AS rule_id,
    max(confidence) AS confidence,
    count(*) AS n_findings,
    count(DISTINCT text_no) AS n_rows,
    count(DISTINCT source)::INTEGER AS n_sources,
    min(seen_at) AS first_seen,
    max(seen_at) AS last_seen
FROM $findings()
GROUP BY fingerprint, masked
