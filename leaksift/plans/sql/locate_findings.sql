SELECT file_id, rule_id, exact_offset, start_offset FROM $file_findings()
