SELECT allow_id, count(file_id) AS n_findings
FROM $active_entries() AS entry LEFT JOIN $file_findings() AS finding ON $entry_covers_finding()
GROUP BY allow_id
