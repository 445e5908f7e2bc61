-- The labels of both families, each given the first free name in turn.
WITH RECURSIVE usage AS (
    SELECT 'amenity' AS family, amenity AS label, listing_id FROM {amenities_standardized}
    UNION ALL
    SELECT 'verification', host_verification, listing_id FROM {verifications_long}
), numbered AS MATERIALIZED (
    SELECT family, label, count(DISTINCT listing_id) AS listing_count,
           row_number() OVER (PARTITION BY family ORDER BY label)::INTEGER AS flag_position,
           replace(translate(lower(label), ' -/\,.:;’''"()[]{}', '____'), '&', 'and') AS base
    FROM usage
    WHERE label IS NOT NULL
    GROUP BY family, label
), naming(family, flag_position, taken) AS (
    SELECT DISTINCT family, 0, ['', 'listing_id', 'valid_from', 'valid_to'] FROM numbered
    UNION ALL
    SELECT next.family, next.flag_position, list_append(taken, [
        name FOR name IN [if(n = 0, base, base || '_' || n) FOR n IN range(len(taken) + 1)]
        IF NOT list_contains(taken, name)
    ][1])
    FROM naming JOIN numbered AS next ON next.family = naming.family AND next.flag_position = naming.flag_position + 1
)
SELECT family, label, flag_position, taken[-1] AS column_name, listing_count
FROM numbered JOIN naming USING (family, flag_position)
