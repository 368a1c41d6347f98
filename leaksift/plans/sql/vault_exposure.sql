WITH texts AS (SELECT * FROM $all_texts() WHERE source IN ('source_files', 'commit_messages', 'log_lines'))
SELECT entry_id, vault_entries.team,
    count(DISTINCT row_id) FILTER (source = 'source_files') AS n_files,
    count(DISTINCT row_id) FILTER (source = 'commit_messages') AS n_commits,
    count(DISTINCT row_id) FILTER (source = 'log_lines') AS n_log_lines,
    bool_or(is_public IS TRUE) AS in_public_repo
FROM vault_entries LEFT JOIN $findings() ON secret = secret_value LEFT JOIN repos USING (repo_id)
GROUP BY ALL
