WITH nodes AS MATERIALIZED $json_nodes(),
steps AS (
    SELECT change_id, places AS way,
        coalesce(replace(replace(safe_name, '~', '~0'), '/', '~1'), places[-1]::VARCHAR) AS step
    FROM nodes
),
texts AS (
    SELECT change_id, '/' || string_agg(step, '/' ORDER BY way) AS json_path, concat(name || '=', value) AS text
    FROM (SELECT *, unnest([places[:depth] FOR depth IN generate_series(1, len(places))]) AS way FROM nodes)
    JOIN steps USING (change_id, way)
    WHERE value IS NOT NULL
    GROUP BY change_id, places, name, value
)
SELECT change_id, json_path, rule_id, match_redacted, confidence FROM $findings()
