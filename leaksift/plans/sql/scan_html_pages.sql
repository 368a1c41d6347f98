WITH tokenised AS (
    SELECT page_id, html, [
        {
            'token': token,
            'code': coalesce(
                MAP {'&quot;': 34, '&apos;': 39, '&lt;': 60, '&gt;': 62, '&amp;': 38}[token],
                try_cast(regexp_extract(token, '^&#([0-9]+);$', 1) AS INTEGER),
                try_cast('0x' || regexp_extract(token, '^&#[xX]([0-9a-fA-F]+);$', 1) AS INTEGER))
        }
        FOR token IN regexp_extract_all(html, '&#?\w+;|[^&]+|&')
    ] AS tokens
    FROM pages
),
texts AS (
    SELECT page_id, false AS is_decoded, html AS text FROM pages
    UNION ALL
    SELECT page_id, true, array_to_string([if(t.code BETWEEN 1 AND 127, chr(t.code), t.token) FOR t IN tokens], '')
    FROM tokenised
),
found AS (SELECT *, bool_and(is_decoded) OVER (PARTITION BY page_id, secret) AS is_hidden FROM $findings())
SELECT page_id,
    count(*) FILTER (NOT is_decoded) AS n_raw,
    count(*) FILTER (is_decoded) AS n_decoded,
    count(DISTINCT secret) FILTER (is_hidden) AS n_hidden
FROM pages LEFT JOIN found USING (page_id)
GROUP BY page_id
