coalesce(entry.repo_id = finding.repo_id, true)
    AND coalesce(entry.rule_id = finding.rule_id, true)
    AND coalesce(starts_with(finding.file_path, entry.path_prefix), true)
    AND coalesce(lower(entry.fingerprint) = finding.fingerprint, true)
