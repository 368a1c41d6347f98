WITH texts AS (SELECT ticket_id, body AS text FROM tickets)
SELECT ticket_id, rule_id, provider, match_redacted, start_offset, entropy, confidence FROM $findings()
