WITH lines AS (
    SELECT *, sum(strlen(message) + 1) OVER (PARTITION BY stream_id ORDER BY line_no, log_id) AS next_offset
    FROM (SELECT DISTINCT stream_id, line_no, log_id, message FROM log_lines WHERE message IS NOT NULL)
),
texts AS (
    SELECT stream_id, string_agg(message, chr(10) ORDER BY line_no, log_id) AS text FROM lines GROUP BY stream_id
),
key_rule AS (SELECT * FROM $builtin_rules() WHERE rule_id = 'private-key')
SELECT stream_id,
    arg_min(log_id, next_offset) AS first_log_id,
    arg_max(log_id, next_offset) AS last_log_id,
    count(*) AS n_rows,
    fingerprint
FROM $matches(key_rule) JOIN lines USING (stream_id)
WHERE next_offset > exact_offset AND next_offset - strlen(message) - 1 < exact_offset + strlen(matched)
GROUP BY stream_id, exact_offset, fingerprint
HAVING count(*) > 1
