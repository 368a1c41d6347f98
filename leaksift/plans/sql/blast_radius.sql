WITH RECURSIVE openings AS MATERIALIZED (
    SELECT DISTINCT repo_id AS opener, grants_repo_id AS opened
    FROM $file_findings() JOIN vault_entries ON secret = secret_value
    WHERE revoked_at IS NULL AND grants_repo_id IS NOT NULL
),
reached(repo_id, hops, via_repo_id) USING KEY (repo_id) AS (
    SELECT repo_id, 0, NULL::BIGINT FROM repos WHERE is_public
    UNION ALL
    SELECT opened, min(hops) + 1, min(opener)
    FROM reached JOIN openings ON opener = repo_id
    WHERE opened NOT IN (SELECT repo_id FROM recurring.reached)
    GROUP BY opened
)
SELECT * FROM reached
