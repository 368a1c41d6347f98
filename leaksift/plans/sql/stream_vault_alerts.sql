SELECT DISTINCT log_id, entry_id, service, team, (received_at >= revoked_at) IS TRUE AS after_revocation
FROM $log_findings() JOIN vault_entries ON secret = secret_value
