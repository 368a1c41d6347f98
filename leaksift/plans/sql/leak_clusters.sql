WITH RECURSIVE holdings AS MATERIALIZED (SELECT DISTINCT repo_id, secret FROM $file_findings()),
links AS MATERIALIZED (
    SELECT DISTINCT one.repo_id AS here, other.repo_id AS there
    FROM holdings AS one JOIN holdings AS other USING (secret)
),
reach AS (
    SELECT here AS repo_id, there AS member FROM links
    UNION
    SELECT repo_id, there FROM reach JOIN links ON here = member
)
SELECT reach.repo_id, min(member) AS cluster_id, count(DISTINCT member) AS n_repos, count(DISTINCT secret) AS n_secrets
FROM reach JOIN holdings ON holdings.repo_id = member
GROUP BY reach.repo_id
