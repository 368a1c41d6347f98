SELECT ticket_id, 'subject' AS field, subject AS text FROM tickets
UNION ALL SELECT ticket_id, 'body', body FROM tickets
UNION ALL SELECT ticket_id, 'replies[' || (generate_subscripts(replies, 1) - 1) || ']', unnest(replies).body
FROM tickets
