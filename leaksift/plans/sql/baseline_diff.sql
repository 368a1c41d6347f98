WITH periods AS (
    SELECT service, fingerprint,
        count(DISTINCT log_id) FILTER (received_at < TIMESTAMPTZ '2025-03-24 00:00:00+00') AS n_baseline,
        count(DISTINCT log_id) FILTER (received_at >= TIMESTAMPTZ '2025-03-24 00:00:00+00') AS n_recent
    FROM $log_findings()
    GROUP BY ALL
)
SELECT service, fingerprint,
    CASE WHEN n_baseline = 0 THEN 'new' WHEN n_recent = 0 THEN 'gone' ELSE 'persisting' END AS status,
    n_baseline, n_recent
FROM periods
