WITH texts AS (
    SELECT log_id, if(received_at < TIMESTAMPTZ '2025-03-16 00:00:00+00', 'v1', 'v2') AS pack, message AS text
    FROM log_lines
),
old_pack AS $pack('v1'),
new_pack AS $pack('v2')
SELECT log_id, pack, rule_id, match_redacted, start_offset, confidence FROM $pack_findings(old_pack) WHERE pack = 'v1'
UNION ALL
SELECT log_id, pack, rule_id, match_redacted, start_offset, confidence FROM $pack_findings(new_pack) WHERE pack = 'v2'
