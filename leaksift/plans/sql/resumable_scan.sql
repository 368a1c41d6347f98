WITH texts AS (SELECT commit_id, message AS text FROM commit_messages)
SELECT commit_id, rule_id, description, match_redacted, start_offset, entropy, confidence FROM $findings()
