-- The findings of the given rules in relation `texts`.
WITH reported AS (SELECT * REPLACE (matched AS text) FROM $matches($1) WHERE is_reported)
SELECT *, redacted AS match_redacted FROM $redactions(reported)
