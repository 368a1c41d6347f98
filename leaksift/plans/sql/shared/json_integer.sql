CASE WHEN json_type($1) IN ('BIGINT', 'UBIGINT') THEN try_cast($1::VARCHAR AS BIGINT) END
