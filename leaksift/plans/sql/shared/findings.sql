-- The findings of the built-in rules in relation `texts`.
WITH builtin AS $builtin_rules()
SELECT * FROM $pack_findings(builtin)
