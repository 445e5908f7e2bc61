-- Every non-empty record of every delivered file as a list of fields, of which empty ones are null.
WITH files AS (
    SELECT dataset, file_name, regexp_extract_all(csv_text || chr(10), '(?:"[^"]*"|[^"\n])*\n') AS lines
    FROM csv_files
), records AS (
    SELECT dataset, file_name, generate_subscripts(lines, 1) AS place,
           regexp_replace(unnest(lines), '\r?\n$', '') AS record
    FROM files
)
SELECT dataset, file_name,
       place = min(place) OVER (PARTITION BY file_name) AS is_header,
       [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,"]*),', 1)] AS fields
FROM records
WHERE record <> ''
