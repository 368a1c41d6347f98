WITH texts AS (SELECT file_id, body AS text FROM source_files),
located AS (
    SELECT file_id, rule_id, matched,
        string_split(left(file.text, n_before), chr(10)) AS lines_before,
        left(file.starred, n_before) AS starred_before
    FROM $findings() JOIN $scrubbed(file_id) AS file USING (file_id)
)
SELECT file_id, rule_id,
    len(lines_before)::INTEGER AS line_no,
    (length(lines_before[-1]) + 1)::INTEGER AS column_no,
    (len(lines_before) + len(string_split(matched[:-2], chr(10))) - 1)::INTEGER AS end_line_no,
    right(starred_before, least(40, length(lines_before[-1]))) AS lead_in
FROM located
