WITH texts AS (SELECT file_id, body AS text FROM source_files),
runs AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS run_no
    FROM (SELECT file_id, regexp_extract_all(text, '[\w+/-]+|[^\w+/-]+') AS found FROM texts)
),
placed AS (
    SELECT file_id, token,
        sum(strlen(token)) OVER so_far - strlen(token) AS exact_offset,
        sum(length(token)) OVER so_far + 1 AS stop
    FROM runs
    WINDOW so_far AS (PARTITION BY file_id ORDER BY run_no)
),
tokens AS (SELECT *, $entropy(token) AS entropy FROM placed WHERE regexp_full_match(token, '[\w+/-]{20,}'))
SELECT file_id, exact_offset::INTEGER AS exact_offset, $mask(token) AS masked, entropy,
    least(0.75, 0.3 + (entropy - 3) * 0.225) AS confidence
FROM tokens JOIN $scrubbed(file_id) USING (file_id)
WHERE entropy >= 4 - 1e-12
    AND len([span FOR span IN spans IF span.start < stop AND span.stop > stop - length(token)]) = 0
