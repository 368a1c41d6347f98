WITH texts AS (SELECT file_id, body AS text FROM source_files), full_pack AS $pack('v2')
SELECT file_id, rule_id, description, match_redacted, start_offset, entropy, confidence FROM $pack_findings(full_pack)
