WITH texts AS (SELECT DISTINCT log_id, message AS text FROM log_lines), full_pack AS $pack('v2')
SELECT rule_key, rule_id, count(secret) AS n_findings, count(DISTINCT log_id) AS n_lines,
    count(DISTINCT secret) AS n_secrets, avg(entropy) AS mean_entropy
FROM full_pack LEFT JOIN $pack_findings(full_pack) USING (rule_key, rule_id)
GROUP BY ALL
