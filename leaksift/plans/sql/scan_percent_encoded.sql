WITH texts AS (
    SELECT log_id, array_to_string([
        if(regexp_full_match(token, '%[0-7][0-9a-fA-F]'), chr(try_cast('0x' || token[2:] AS INTEGER)), token)
        FOR token IN regexp_extract_all(message, '%[0-7][0-9a-fA-F]|[^%]+|%')
    ], '') AS text
    FROM log_lines
    WHERE contains(message, '%')
)
SELECT DISTINCT log_id, rule_id, fingerprint, masked FROM $findings() ANTI JOIN $log_findings() USING (log_id, secret)
