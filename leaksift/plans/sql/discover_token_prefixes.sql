WITH texts AS (SELECT file_id, body AS text FROM source_files),
tokens AS (
    SELECT file_id, token, regexp_extract(token, '^.*[_-]') AS prefix, regexp_extract(token, '[^_-]*$') AS tail
    FROM (SELECT file_id, unnest(regexp_extract_all(redacted, '[\w-]+')) AS token FROM $scrubbed(file_id))
    WHERE regexp_full_match(token, '[A-Za-z]{2,12}[_-][A-Za-z0-9]{20,}')
)
SELECT prefix, count(DISTINCT token) AS n_tokens, count(DISTINCT file_id) AS n_files,
    min(length(tail))::INTEGER AS min_tail, max(length(tail))::INTEGER AS max_tail
FROM tokens
WHERE $entropy(tail) >= 4 - 1e-12
GROUP BY prefix
HAVING n_tokens >= 2
