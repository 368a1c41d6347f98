WITH texts AS (SELECT commit_id, message AS text FROM commit_messages),
full_pack AS $pack('v2'),
hits AS (
    SELECT *, count(*) OVER (PARTITION BY rule_id) AS n_hits
    FROM (SELECT DISTINCT rule_id, commit_id, secret FROM $matches(full_pack))
)
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS n_shared, a.n_hits AS n_a, b.n_hits AS n_b
FROM hits AS a JOIN hits AS b USING (commit_id, secret)
WHERE a.rule_id < b.rule_id
GROUP BY ALL
