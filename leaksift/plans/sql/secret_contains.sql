WITH texts AS (SELECT ticket_id, body AS text FROM tickets)
SELECT ticket_id, CASE WHEN body IS NOT NULL THEN ticket_id IN (SELECT ticket_id FROM $findings()) END AS has_secret
FROM tickets
