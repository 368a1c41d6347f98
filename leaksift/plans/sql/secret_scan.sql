SELECT file_id, rule_id, description, match_redacted, start_offset, entropy, confidence FROM $file_findings()
