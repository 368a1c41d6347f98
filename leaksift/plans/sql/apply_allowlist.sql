SELECT file_id, rule_id, match_redacted, start_offset,
    (SELECT min(allow_id) FROM $active_entries() AS entry WHERE $entry_covers_finding()) AS allow_id
FROM $file_findings() AS finding
