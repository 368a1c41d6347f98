SELECT * FROM config_blobs
QUALIFY row_number() OVER (PARTITION BY config_id ORDER BY revision DESC, change_id DESC) = 1 AND NOT is_deleted
