CASE WHEN length($1) <= 8 THEN repeat('*', length($1)) ELSE left($1, 4) || '********' || right($1, 4) END
