SELECT change_id, (row_number() OVER (PARTITION BY change_id ORDER BY places) - 1)::INTEGER AS leaf_index,
    safe_name AS member_name, safe_value AS scrubbed
FROM $json_nodes()
WHERE value IS NOT NULL
