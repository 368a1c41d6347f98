-- From columns rule_id and entropy.
CASE
    WHEN regexp_matches(lower(rule_id), 'generic|entropy')
        THEN CASE WHEN NOT isnan(entropy) THEN least(0.75, greatest(0.3, 0.3 + (entropy - 3) * 0.225)) END
    WHEN regexp_matches(lower(rule_id), 'private-key|aws|gcp|azure|github|gitlab|slack|stripe|jwt') THEN 0.95
    WHEN rule_id IS NOT NULL THEN 0.85
END::DOUBLE
