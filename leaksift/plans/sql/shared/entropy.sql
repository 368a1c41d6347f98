CASE WHEN $1 = '' THEN 0 ELSE list_entropy(regexp_extract_all(hex(encode($1)), '..')) END
