WITH secrets AS (
    SELECT team, fingerprint,
        bool_or(confidence >= 0.9) AS is_confident,
        bool_or(is_public IS TRUE) AS is_public,
        count(DISTINCT file_id) AS n_files
    FROM $file_findings() LEFT JOIN repos USING (repo_id)
    GROUP BY team, fingerprint
)
SELECT team, (row_number() OVER urgency)::INTEGER AS priority, fingerprint, is_confident, is_public, n_files
FROM secrets
WINDOW urgency AS (PARTITION BY team ORDER BY is_confident DESC, is_public DESC, n_files DESC, fingerprint)
QUALIFY priority <= 10
