WITH texts AS (SELECT file_id, body AS text FROM source_files),
old_pack AS $pack('v1'),
new_pack AS $pack('v2'),
old_findings AS MATERIALIZED (SELECT file_id, rule_id, match_redacted, start_offset FROM $pack_findings(old_pack)),
new_findings AS MATERIALIZED (SELECT file_id, rule_id, match_redacted, start_offset FROM $pack_findings(new_pack))
SELECT *, 'added' AS change FROM (SELECT * FROM new_findings EXCEPT ALL SELECT * FROM old_findings)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM old_findings EXCEPT ALL SELECT * FROM new_findings)
