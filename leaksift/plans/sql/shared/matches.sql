-- Every match of the given rules in relation `texts`, with that relation's columns.
-- A private-use character marks where the matches begin.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS text_no, * FROM texts),
tried AS MATERIALIZED (
    SELECT text_no, text, rule.*
    FROM (SELECT text_no, text, lower(text) AS lowered FROM numbered), $1 AS rule
    WHERE coalesce(list_bool_or([contains(lowered, lower(keyword)) FOR keyword IN keywords]), true)
),
listed AS MATERIALIZED (
    SELECT * EXCLUDE (text),
        regexp_extract_all(text, pattern, 0) AS found,
        regexp_extract_all(text, pattern, secret_group) AS captured,
        string_split(regexp_replace(text, pattern, chr(57344) || '\0', 'g'), chr(57344))[:-2] AS stretches
    FROM tried
    WHERE regexp_matches(text, pattern)
),
unnested AS (
    SELECT text_no, rule_key, rule_id, provider, category, description, min_entropy,
        regexp_matches(lower(rule_id), 'generic|entropy') AS is_generic,
        generate_subscripts(found, 1) AS match_no,
        unnest(found) AS matched,
        unnest(captured) AS captured,
        unnest(stretches) AS stretch
    FROM listed
),
placed AS (
    SELECT * EXCLUDE (captured, stretch),
        coalesce(nullif(captured, ''), matched) AS secret,
        (sum(strlen(stretch)) OVER so_far)::INTEGER AS exact_offset,
        (sum(length(stretch)) OVER so_far)::INTEGER AS n_before
    FROM unnested
    WINDOW so_far AS (PARTITION BY text_no, rule_key, rule_id ORDER BY match_no)
),
kept AS MATERIALIZED (
    SELECT * FROM (SELECT *, $entropy(secret) AS entropy FROM placed)
    WHERE min_entropy IS NULL OR entropy >= min_entropy - 1e-12
),
pools AS (
    SELECT text_no, list(DISTINCT secret) AS secrets, list(secret) FILTER (NOT is_generic) AS named
    FROM kept
    GROUP BY text_no
)
SELECT numbered.*, kept.* EXCLUDE (text_no), secrets,
    NOT (is_generic AND coalesce(list_bool_or([contains(secret, other) FOR other IN named]), false)) AS is_reported,
    strlen(left(text, instr(text, matched) - 1))::INTEGER AS start_offset,
    $confidence() AS confidence,
    sha256(secret) AS fingerprint,
    $mask(secret) AS masked
FROM kept JOIN numbered USING (text_no) JOIN pools USING (text_no)
