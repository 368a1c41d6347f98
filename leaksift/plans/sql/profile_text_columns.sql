WITH one_row AS (SELECT 1),
texts AS (
    SELECT 'documents' AS table_name, column_name, cell AS text
    FROM (FROM one_row LEFT JOIN documents ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (text, lang, source))
    UNION ALL SELECT 'conversations', column_name, cell
    FROM (FROM one_row LEFT JOIN conversations ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (role, text))
    UNION ALL SELECT 'tickets', column_name, cell
    FROM (FROM one_row LEFT JOIN tickets ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (service, reporter, subject, body))
    UNION ALL SELECT 'intake_lines', 'payload', payload
    FROM one_row LEFT JOIN intake_lines ON true
    UNION ALL SELECT 'vault_entries', column_name, cell
    FROM (FROM one_row LEFT JOIN vault_entries ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (team, kind, secret_value, previous_value))
),
sizes AS (SELECT table_name, column_name, count(text) AS n_values FROM texts GROUP BY ALL)
SELECT table_name, column_name, n_values,
    count(DISTINCT text_no) AS n_flagged, count(text_no) AS n_findings, max(confidence) AS max_confidence
FROM sizes LEFT JOIN $findings() USING (table_name, column_name)
GROUP BY ALL
