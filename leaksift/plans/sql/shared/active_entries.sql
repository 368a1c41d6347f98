SELECT * FROM allowlist
WHERE (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2025-03-31 00:00:00+00')
    AND coalesce(repo_id::VARCHAR, rule_id, path_prefix, fingerprint) IS NOT NULL
