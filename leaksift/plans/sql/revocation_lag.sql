WITH texts AS $every_field(),
leaked AS (
    SELECT entry_id, team, any_value(revoked_at) IS NOT NULL AS is_revoked,
        (epoch_us(any_value(revoked_at)) - epoch_us(min(seen_at))) / 1e6 AS seconds
    FROM vault_entries JOIN $findings() ON secret = secret_value
    GROUP BY entry_id, team
)
SELECT team,
    count(*) AS n_leaked,
    count(*) FILTER (NOT is_revoked) AS n_unrevoked,
    count(*) FILTER (seconds <= 0) AS n_revoked_before,
    count(*) FILTER (seconds > 0) AS n_revoked_after,
    count(*) FILTER (is_revoked AND seconds IS NULL) AS n_revoked_undated,
    median(seconds) FILTER (seconds > 0) AS median_lag_seconds
FROM leaked
GROUP BY team
