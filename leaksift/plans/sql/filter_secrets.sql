WITH texts AS (SELECT commit_id, repo_id, author, committed_at, message AS text FROM commit_messages)
SELECT DISTINCT commit_id, repo_id, author, committed_at FROM $findings()
