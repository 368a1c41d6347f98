WITH texts AS (SELECT config_id, repo_id, body AS text FROM $current_configs())
SELECT repo_id, count(*) AS n_configs, count(*) FILTER (n_findings > 0) AS n_leaking,
    sum(n_findings)::BIGINT AS n_findings
FROM $scrubbed(config_id)
GROUP BY repo_id
