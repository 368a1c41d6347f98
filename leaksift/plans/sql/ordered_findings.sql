SELECT file_id,
    (row_number() OVER in_order - 1)::INTEGER AS finding_index,
    rule_id, description, match_redacted, start_offset, entropy, confidence
FROM $file_findings()
WINDOW in_order AS (PARTITION BY file_id ORDER BY start_offset, rule_id, exact_offset)
