-- DuckDB alone also accepts trailing commas, NaN and Infinity.
json_valid($1) AND NOT regexp_matches(regexp_replace($1, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i)nan|inf')
