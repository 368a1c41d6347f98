WITH texts AS (SELECT file_id, body AS text FROM source_files)
SELECT file_id, redacted AS body, n_findings FROM $scrubbed(file_id)
