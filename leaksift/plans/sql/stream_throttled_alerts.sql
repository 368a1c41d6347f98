WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY fingerprint ORDER BY received_at, log_id) AS sighting_no
    FROM (SELECT DISTINCT fingerprint, log_id, received_at FROM $log_findings() WHERE confidence >= 0.9)
),
alerts AS (
    SELECT *, 0::BIGINT AS n_muted FROM sightings WHERE sighting_no = 1
    UNION ALL
    SELECT later.*, later.sighting_no - alerts.sighting_no - 1
    FROM alerts JOIN sightings AS later USING (fingerprint)
    WHERE epoch_us(later.received_at) - epoch_us(alerts.received_at) >= 86400e6
    QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY later.sighting_no) = 1
)
SELECT fingerprint, log_id, received_at, n_muted FROM alerts
