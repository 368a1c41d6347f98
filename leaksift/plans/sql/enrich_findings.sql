SELECT finding_id, rule_id, match_redacted, provider, category
FROM past_findings LEFT JOIN $builtin_rules() USING (rule_id)
