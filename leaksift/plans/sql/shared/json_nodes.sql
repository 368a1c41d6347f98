-- Every value inside the valid JSON configurations, with its name and string value as they are and redacted.
WITH RECURSIVE valid AS MATERIALIZED (
    SELECT DISTINCT change_id, body FROM config_blobs
    WHERE NOT is_deleted AND lower(blob_format) = 'json' AND $is_strict_json(body)
),
walked AS (
    SELECT change_id, []::BIGINT[] AS places, NULL::VARCHAR AS name, body::JSON AS node FROM valid
    UNION ALL
    SELECT change_id, list_append(places, max(child.place)), any_value(child.name), arg_max(child.value, child.place)
    FROM (SELECT change_id, places, unnest($json_members(node)) AS child FROM walked)
    GROUP BY change_id, places, coalesce(child.name, child.place::VARCHAR)
),
inside AS MATERIALIZED (
    SELECT change_id, places, name, CASE json_type(node) WHEN 'VARCHAR' THEN node ->> '$' END AS value
    FROM walked WHERE len(places) > 0
),
texts AS (
    SELECT change_id, coalesce(name || '=', '') || value AS text FROM inside UNION SELECT change_id, name FROM inside
),
builtin AS $builtin_rules(),
pooled AS (
    SELECT * FROM (SELECT *, unnest([name, value]) AS text, unnest([true, false]) AS is_name FROM inside)
    LEFT JOIN (SELECT change_id, list(DISTINCT secret) AS secrets FROM $matches(builtin) GROUP BY ALL) USING (change_id)
)
SELECT change_id, places, name, value,
    any_value(redacted) FILTER (is_name) AS safe_name, any_value(redacted) FILTER (NOT is_name) AS safe_value
FROM $redactions(pooled)
GROUP BY ALL
