WITH texts AS (SELECT log_id, message AS text FROM log_lines)
SELECT log_id, rule_id, description, match_redacted, start_offset, entropy, confidence FROM $findings()
