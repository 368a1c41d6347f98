WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY config_id ORDER BY revision, change_id) AS change_no
    FROM (SELECT DISTINCT * FROM config_blobs)
),
texts AS (SELECT config_id, change_no, body AS text FROM changes WHERE NOT is_deleted),
holdings AS (
    SELECT *, change_no - row_number() OVER (PARTITION BY config_id, fingerprint ORDER BY change_no) AS run_no
    FROM (SELECT DISTINCT config_id, change_no, fingerprint FROM $findings())
),
runs AS (
    SELECT config_id, fingerprint, min(change_no) AS first_no, count(*) AS n_changes
    FROM holdings
    GROUP BY config_id, fingerprint, run_no
)
SELECT runs.config_id, fingerprint, opened.change_id AS opened_change_id, closed.change_id AS closed_change_id,
    n_changes, opened.changed_at AS opened_at, closed.changed_at AS closed_at
FROM runs
JOIN changes AS opened ON opened.config_id = runs.config_id AND opened.change_no = first_no
LEFT JOIN changes AS closed ON closed.config_id = runs.config_id AND closed.change_no = first_no + n_changes
