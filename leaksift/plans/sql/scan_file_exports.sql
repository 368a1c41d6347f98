WITH texts AS (SELECT ticket_id, body AS text FROM tickets)
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, ticket_id, rule_id, match_redacted, start_offset, confidence
FROM $findings()
