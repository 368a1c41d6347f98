WITH scored AS (SELECT finding_id, rule_id, confidence FROM $scored_past_findings()),
confident AS (SELECT * FROM scored WHERE confidence >= 0.9),
of_rule AS (SELECT * FROM scored WHERE rule_id IN ('slack-bot-token', 'generic-api-key'))
SELECT 'confident' AS selection, * FROM confident
UNION ALL SELECT 'rule', * FROM of_rule
UNION ALL SELECT 'both', * FROM (SELECT * FROM confident INTERSECT SELECT * FROM of_rule)
