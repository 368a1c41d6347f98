WITH lines AS (SELECT service, log_id, received_at, count(*) AS n_findings FROM $log_findings() GROUP BY ALL),
pauses AS (
    SELECT *,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY service ORDER BY received_at) AS pause
    FROM lines
),
incidents AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY service ORDER BY received_at) AS incident_no
    FROM pauses
)
SELECT service, min(received_at) AS started_at, max(received_at) AS ended_at,
    count(*) AS n_lines, sum(n_findings)::BIGINT AS n_findings
FROM incidents
GROUP BY service, incident_no
