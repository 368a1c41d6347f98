WITH used AS (SELECT * FROM $scored_past_findings() WHERE is_leak IS NOT NULL AND confidence IS NOT NULL)
SELECT percent::INTEGER AS threshold_pct,
    count(is_leak) AS n_kept,
    count(*) FILTER (is_leak) AS n_leaks,
    n_leaks / nullif(n_kept, 0) AS leak_precision,
    n_leaks / (SELECT nullif(count(*), 0) FROM used WHERE is_leak) AS leak_recall
FROM range(30, 100, 5) AS thresholds(percent) LEFT JOIN used ON confidence >= percent / 100 - 1e-9
GROUP BY percent
