WITH texts AS MATERIALIZED (
    SELECT source, row_id, if(source IN ('log_lines', 'commit_messages'), 'message', 'body') AS field, text
    FROM $all_texts() WHERE source NOT IN ('tickets', 'documents')
    UNION ALL SELECT 'tickets', * FROM $ticket_texts()
),
builtin AS $builtin_rules(),
issued AS (SELECT trim(unnest([secret_value, previous_value]), E' \t\n\f\r' || chr(11)) AS secret FROM vault_entries),
known AS MATERIALIZED (SELECT secret FROM $matches(builtin) UNION SELECT secret FROM issued WHERE length(secret) > 8),
pooled AS (
    SELECT * FROM texts JOIN (
        SELECT source, row_id, field, list(secret) AS secrets FROM texts JOIN known ON contains(text, secret) GROUP BY ALL
    ) USING (source, row_id, field)
)
SELECT source, row_id, field, redacted AS scrubbed, len(spans) AS n_spans FROM $redactions(pooled)
