SELECT rule_id,
    sum(n_sharing)::BIGINT AS n_secrets,
    count(*) AS n_masks,
    coalesce(sum(n_sharing) FILTER (n_sharing > 1), 0)::BIGINT AS n_ambiguous,
    max(n_sharing) AS largest_group
FROM (SELECT rule_id, masked, count(DISTINCT secret) AS n_sharing FROM $file_findings() GROUP BY ALL)
GROUP BY rule_id
