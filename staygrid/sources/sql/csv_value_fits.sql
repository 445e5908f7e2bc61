-- Whether a field is empty or written as a value of the type named in kind.
value IS NULL OR CASE kind
    WHEN 'boolean' THEN lower(value) IN ('t', 'f', 'true', 'false')
    WHEN 'int' THEN regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS INTEGER) IS NOT NULL
    WHEN 'bigint' THEN regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL
    WHEN 'double' THEN regexp_full_match(value, '[+-]?\d+(\.\d+)?')
    WHEN 'date' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d') AND try_cast(value AS DATE) IS NOT NULL
    WHEN 'timestamp' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        AND try_cast(value AS TIMESTAMP) IS NOT NULL
    ELSE true
END
