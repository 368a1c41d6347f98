SELECT entry_id, $entropy(secret_value) AS entropy, entropy >= 4 - 1e-12 AS is_high FROM vault_entries
