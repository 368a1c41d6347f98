SELECT entry_id, $mask(secret_value) AS secret_value, $mask(previous_value) AS previous_value FROM vault_entries
