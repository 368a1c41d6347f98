WITH texts AS (SELECT * FROM $all_texts() WHERE seen_at IS NOT NULL),
arrivals AS (SELECT secret, source, epoch_us(min(seen_at)) AS micros FROM $findings() GROUP BY ALL),
lags AS (
    SELECT first(source) OVER in_order AS first_source, source AS later_source,
        (micros - first(micros) OVER in_order) / 1e6 AS seconds
    FROM arrivals
    WINDOW in_order AS (PARTITION BY secret ORDER BY micros, source)
)
SELECT first_source, later_source, count(*) AS n_secrets, median(seconds) AS median_lag_seconds
FROM lags
WHERE first_source != later_source
GROUP BY ALL
