SELECT CASE grouping(team, repo_id) WHEN 0 THEN 'repo' WHEN 1 THEN 'team' ELSE 'all' END AS level,
    team, repo_id,
    count(DISTINCT file_id) AS n_files,
    count(DISTINCT found.file_id) AS n_flagged,
    count(secret) AS n_findings,
    count(DISTINCT secret) AS n_secrets,
    count(*) FILTER (confidence >= 0.9) = 0 AS passes
FROM source_files
LEFT JOIN repos USING (repo_id)
LEFT JOIN (SELECT file_id, secret, confidence FROM $file_findings()) AS found USING (file_id)
GROUP BY ROLLUP (team, repo_id)
