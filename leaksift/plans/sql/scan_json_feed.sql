WITH valid AS MATERIALIZED (SELECT line_id, payload FROM intake_lines WHERE $is_strict_json(payload)),
objects AS (SELECT line_id, $json_members(payload) AS members FROM valid WHERE json_type(payload) = 'OBJECT'),
records AS (
    SELECT line_id,
        [member.value FOR member IN members IF member.name = 'id'][1] AS id,
        [member.value FOR member IN members IF member.name = 'text'][1] AS content
    FROM objects
),
texts AS (
    SELECT line_id, $json_integer(id) AS record_id, content ->> '$' AS text
    FROM records
    WHERE record_id IS NOT NULL AND coalesce(json_type(content), 'NULL') IN ('VARCHAR', 'NULL')
)
SELECT line_id,
    CASE
        WHEN objects.line_id IS NULL THEN 'malformed'
        WHEN record_id IS NULL THEN 'invalid'
        WHEN n_findings > 0 THEN 'flagged'
        ELSE 'clean'
    END AS status,
    record_id, n_findings
FROM intake_lines LEFT JOIN objects USING (line_id) LEFT JOIN $scrubbed(line_id) USING (line_id)
