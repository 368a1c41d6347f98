WITH probed AS (
    SELECT *, try(regexp_matches('', pattern)) AS matches_empty,
        len(regexp_extract_all(regexp_replace(pattern, '\\.|\[(?:\\.|[^\]\\])+\]|\(\?[a-z:-]', '', 'g'), '\('))
            AS n_groups
    FROM rule_packs
)
SELECT rule_key, pack, rule_id,
    CASE
        WHEN matches_empty IS NULL THEN 'bad_pattern'
        WHEN secret_group NOT BETWEEN 0 AND n_groups THEN 'bad_group'
        WHEN matches_empty THEN 'matches_empty'
        ELSE 'ok'
    END AS status,
    count(*) OVER (PARTITION BY pack, rule_id) > 1 AS repeated_id
FROM probed
