WITH RECURSIVE texts AS (
    SELECT change_id, 0 AS depth, body AS text FROM config_blobs WHERE NOT is_deleted
    UNION
    SELECT change_id, depth + 1, try(decode(from_base64(piece))) AS plain
    FROM (SELECT change_id, depth, unnest(regexp_extract_all(text, '[A-Za-z0-9+/]{16,}={0,2}')) AS piece FROM texts)
    WHERE regexp_full_match(plain, '[ -~\t\n\r]*')
)
SELECT DISTINCT change_id, depth, rule_id, fingerprint, masked FROM $findings()
