SELECT 'log_lines' AS source, log_id AS row_id, received_at AS seen_at, NULL AS repo_id, message AS text FROM log_lines
UNION SELECT 'commit_messages', commit_id, committed_at, repo_id, message FROM commit_messages
UNION SELECT 'source_files', file_id, NULL, repo_id, body FROM source_files
UNION SELECT 'config_blobs', change_id, changed_at, repo_id, body FROM config_blobs
UNION SELECT 'tickets', ticket_id, opened_at, NULL, body FROM tickets
UNION SELECT 'documents', doc_id, NULL, NULL, text FROM documents
