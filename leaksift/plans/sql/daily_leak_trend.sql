WITH days AS (
    SELECT service, $utc_date(received_at) AS log_day,
        count(DISTINCT log_id) AS n_lines, count(DISTINCT flagged.log_id) AS n_flagged
    FROM log_lines LEFT JOIN (SELECT DISTINCT log_id FROM $log_findings()) AS flagged USING (log_id)
    GROUP BY ALL
),
compared AS (
    SELECT today.*, sum(earlier.n_lines) AS prior_lines, sum(earlier.n_flagged) AS prior_flagged
    FROM days AS today
    LEFT JOIN days AS earlier
        ON earlier.service IS NOT DISTINCT FROM today.service AND today.log_day - earlier.log_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT service, log_day, n_lines, n_flagged,
    n_flagged / n_lines AS leak_rate,
    prior_flagged / prior_lines AS prior_rate,
    (n_flagged >= 5 AND n_flagged * prior_lines > 3 * prior_flagged * n_lines) IS TRUE AS is_spike
FROM compared
