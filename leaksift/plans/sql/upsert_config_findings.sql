WITH texts AS (SELECT config_id, change_id, revision, body AS text FROM $current_configs())
SELECT config_id, change_id, revision, rule_id, match_redacted, start_offset, confidence FROM $findings()
