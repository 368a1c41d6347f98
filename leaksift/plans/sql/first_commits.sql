WITH texts AS (SELECT commit_id, repo_id, author, committed_at, message AS text FROM commit_messages)
SELECT fingerprint, masked, commit_id, repo_id, author, committed_at,
    count(*) OVER (PARTITION BY secret) AS n_commits,
    count(DISTINCT repo_id) OVER (PARTITION BY secret) AS n_repos
FROM (SELECT DISTINCT secret, fingerprint, masked, commit_id, repo_id, author, committed_at FROM $findings())
QUALIFY row_number() OVER (PARTITION BY secret ORDER BY committed_at NULLS LAST, commit_id) = 1
