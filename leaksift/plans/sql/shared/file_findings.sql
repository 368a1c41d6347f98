WITH texts AS (SELECT file_id, repo_id, file_path, body AS text FROM source_files)
SELECT * FROM $findings()
