WITH texts AS $every_field(),
registry AS (
    SELECT rule_id, provider, category, round($confidence(), 2) AS confidence, description
    FROM (SELECT *, 4.5::DOUBLE AS entropy FROM $builtin_rules())
)
SELECT registry.*, count(secret) AS n_findings, count(DISTINCT secret) AS n_secrets,
    count(DISTINCT source)::INTEGER AS n_sources
FROM registry LEFT JOIN $findings() USING (rule_id)
GROUP BY ALL
