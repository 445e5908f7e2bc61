-- Two labels are one edit apart if their common start and end leave at most one character of the longer.
WITH RECURSIVE labels AS MATERIALIZED (
    SELECT amenity, count(DISTINCT listing_id) AS listing_count
    FROM (SELECT listing_id, unnest(list_distinct(amenities_list)) AS amenity FROM {amenity_changes_clean})
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.amenity AS here, b.amenity AS there, greatest(length(here), length(there)) AS longer
    FROM labels AS a, labels AS b
    WHERE least(length(here), length(there)) >= greatest(4, longer - 1)
      AND list_bool_or([
          left(here, n) = left(there, n) AND right(here, longer - 1 - n) = right(there, longer - 1 - n)
          FOR n IN range(longer)
      ])
), reached(origin, amenity) AS (
    SELECT amenity, amenity FROM labels
    UNION
    SELECT origin, there FROM reached JOIN links ON amenity = here
)
SELECT origin AS amenity, max(listing_count) FILTER (labels.amenity = origin) AS listing_count,
       first(labels.amenity ORDER BY labels.listing_count DESC, labels.amenity) AS suggested_label,
       count(*) AS group_size
FROM reached JOIN labels USING (amenity)
GROUP BY origin
