SELECT * EXCLUDE (pack) FROM rule_packs WHERE pack = $1
