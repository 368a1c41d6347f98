-- The main text of every row, and the subjects and replies of tickets.
SELECT * FROM $all_texts()
UNION ALL SELECT 'tickets', ticket_id, opened_at, NULL, subject FROM tickets
UNION ALL SELECT 'tickets', ticket_id, coalesce(reply.posted_at, opened_at), NULL, reply.body
FROM (SELECT *, unnest(replies) AS reply FROM tickets)
