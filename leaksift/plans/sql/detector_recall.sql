WITH texts AS (SELECT file_id, body AS text FROM source_files),
full_pack AS $pack('v2'),
cases AS (
    SELECT kind, file_id, secret_value AS secret
    FROM source_files JOIN vault_entries ON length(secret_value) > 8 AND contains(body, secret_value)
)
SELECT kind, count(*) AS n_cases, count(by_builtin.secret) AS n_builtin, count(by_pack.secret) AS n_pack
FROM cases
LEFT JOIN (SELECT DISTINCT file_id, secret FROM $findings()) AS by_builtin USING (file_id, secret)
LEFT JOIN (SELECT DISTINCT file_id, secret FROM $pack_findings(full_pack)) AS by_pack USING (file_id, secret)
GROUP BY kind
