SELECT CASE grouping(text_id, origin) WHEN 1 THEN 'text' WHEN 2 THEN 'origin' ELSE 'all' END AS level,
    text_id, origin,
    count(*) AS n_findings,
    count(*) FILTER (rule_id = 'slack-bot-token') > 0 AS has_rule,
    bool_and(start_offset > 0) FILTER (confidence >= 0.9) AS all_after_start
FROM $scored_past_findings()
GROUP BY GROUPING SETS (text_id, origin, ())
