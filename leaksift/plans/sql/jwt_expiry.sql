WITH tokens AS (
    SELECT fingerprint, translate(split_part(secret, '.', 2), '-_', '+/') AS segment, count(DISTINCT log_id) AS n_lines
    FROM $log_findings()
    WHERE rule_id = 'jwt'
    GROUP BY ALL
),
decoded AS (
    SELECT fingerprint, try(decode(from_base64(segment || repeat('=', (4 - length(segment) % 4) % 4)))) AS claims
    FROM tokens
),
readable AS MATERIALIZED (SELECT * FROM decoded WHERE $is_strict_json(claims)),
expiries AS (
    SELECT fingerprint, [member.value FOR member IN $json_members(claims) IF member.name = 'exp'][1] AS claim
    FROM readable
)
SELECT fingerprint,
    CASE
        WHEN expiries.fingerprint IS NULL THEN 'unreadable'
        WHEN $json_integer(claim) IS NULL THEN 'no_expiry'
        WHEN $json_integer(claim) <= 1743379200 THEN 'expired'
        ELSE 'unexpired'
    END AS status,
    $json_integer(claim) AS exp_seconds,
    n_lines
FROM tokens LEFT JOIN expiries USING (fingerprint)
