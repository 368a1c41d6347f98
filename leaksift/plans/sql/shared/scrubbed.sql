-- Each row of relation `texts`, redacted with the secrets of all rows that share the given column.
WITH builtin AS $builtin_rules(),
shared AS (
    SELECT $1, list(DISTINCT secret) AS secrets, count(*) FILTER (is_reported) AS n_findings
    FROM $matches(builtin)
    GROUP BY $1
),
pooled AS (SELECT texts.*, secrets, coalesce(n_findings, 0) AS n_findings FROM texts LEFT JOIN shared USING ($1))
SELECT * FROM $redactions(pooled)
