-- The isotonic fit at a point is the greatest, over starts up to it, of the least mean over stops from it.
WITH bins AS (
    SELECT floor(100 * confidence + 1e-6)::INTEGER AS confidence_pct,
        count(*) AS n_labelled, count(*) FILTER (is_leak) AS n_leaks
    FROM $scored_past_findings()
    WHERE is_leak IS NOT NULL AND confidence IS NOT NULL
    GROUP BY ALL
),
stretches AS (
    SELECT low.confidence_pct AS start, high.confidence_pct AS stop,
        sum(inside.n_leaks) / sum(inside.n_labelled) AS mean
    FROM bins AS low, bins AS high, bins AS inside
    WHERE inside.confidence_pct BETWEEN low.confidence_pct AND high.confidence_pct
    GROUP BY ALL
)
SELECT confidence_pct, n_labelled, n_leaks, max(least_mean) AS leak_chance
FROM (
    SELECT bins.*, start, min(mean) AS least_mean
    FROM bins JOIN stretches ON confidence_pct BETWEEN start AND stop
    GROUP BY ALL
)
GROUP BY ALL
