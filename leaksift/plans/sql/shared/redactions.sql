-- The rows of a relation with `text` and `secrets`, each with its merged spans (in characters, from 1)
-- and the text with those spans masked, starred out or blanked.
WITH RECURSIVE subjects AS MATERIALIZED (SELECT row_number() OVER () AS subject_no, * FROM $1),
occurrences AS (
    SELECT subject_no, needle, instr(text, needle) AS start
    FROM (SELECT subject_no, text, unnest([s FOR s IN secrets IF contains(text, s)]) AS needle FROM subjects)
    UNION ALL
    SELECT subject_no, needle, start + instr(substr(text, start + 1), needle)
    FROM occurrences JOIN subjects USING (subject_no)
    WHERE contains(substr(text, start + 1), needle)
),
reaches AS (
    SELECT subject_no, start, max(start + length(needle)) AS stop FROM occurrences GROUP BY ALL
),
breaks AS (
    SELECT *, start >= coalesce(max(stop) OVER earlier, 0) AS is_break
    FROM reaches
    WINDOW earlier AS (PARTITION BY subject_no ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
merged AS (
    SELECT subject_no, min(start) AS start, max(stop) AS stop
    FROM (SELECT *, sum(is_break::INTEGER) OVER (PARTITION BY subject_no ORDER BY start) AS span_no FROM breaks)
    GROUP BY subject_no, span_no
),
pieces AS (
    SELECT subject_no, start, stop, text[kept_from:start - 1] AS kept, text[start:stop - 1] AS covered
    FROM (SELECT *, lag(stop, 1, 1) OVER (PARTITION BY subject_no ORDER BY start) AS kept_from FROM merged)
    JOIN subjects USING (subject_no)
),
heads AS (
    SELECT subject_no, list({'start': start, 'stop': stop}) AS spans, max(stop) AS tail_from,
        string_agg(kept || $mask(covered), '' ORDER BY start) AS masked_head,
        string_agg(kept || repeat('*', length(covered)), '' ORDER BY start) AS starred_head,
        string_agg(kept || '<secret>', '' ORDER BY start) AS blanked_head
    FROM pieces
    GROUP BY subject_no
)
SELECT subjects.*, coalesce(spans, []) AS spans,
    coalesce(masked_head || substr(text, tail_from), text) AS redacted,
    coalesce(starred_head || substr(text, tail_from), text) AS starred,
    coalesce(blanked_head || substr(text, tail_from), text) AS blanked
FROM subjects LEFT JOIN heads USING (subject_no)
