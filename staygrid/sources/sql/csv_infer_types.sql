-- Every type tried on every value of every delivered column.
WITH records AS MATERIALIZED {csv_records},
named AS (
    SELECT header.dataset, unnest(header.fields) AS column_name, unnest(record.fields) AS field, record.is_header
    FROM records AS header JOIN records AS record USING (file_name)
    WHERE header.is_header AND len(header.fields) = len(record.fields)
), trials AS (
    SELECT *, if(is_header, NULL, field) AS value, unnest(range(6)) AS preference,
           unnest(['boolean', 'bigint', 'double', 'date', 'timestamp', 'string']) AS kind
    FROM named
), verdicts AS (
    SELECT dataset, column_name, kind, preference, bool_and({csv_value_fits}) AS fits,
           count(value) AS value_count, count(*) FILTER (field IS NULL AND NOT is_header) AS empty_count,
           dataset || '.' || column_name IN ('CALENDAR.RESERVATION_ID', 'LISTINGS.PRICE') AS is_forced
    FROM trials GROUP BY ALL
)
SELECT dataset, column_name,
       if(is_forced OR value_count = 0, 'string', arg_min(kind, preference)) AS inferred_type,
       is_forced, value_count, empty_count
FROM verdicts
WHERE fits
GROUP BY dataset, column_name, is_forced, value_count, empty_count
