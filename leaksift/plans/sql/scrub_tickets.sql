WITH texts AS $ticket_texts()
SELECT ticket_id, field, redacted AS scrubbed FROM $scrubbed(ticket_id)
