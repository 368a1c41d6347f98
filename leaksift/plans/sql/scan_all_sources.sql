WITH texts AS $all_texts()
SELECT source, row_id, rule_id, match_redacted, start_offset, confidence, fingerprint FROM $findings()
