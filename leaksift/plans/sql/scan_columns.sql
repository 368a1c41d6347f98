WITH texts AS $ticket_texts()
SELECT ticket_id, field AS column_name, rule_id, description, match_redacted, start_offset, entropy, confidence
FROM $findings()
