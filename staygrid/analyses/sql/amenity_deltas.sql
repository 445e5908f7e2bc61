-- The labels that only one of two consecutive versions has.
WITH versions AS MATERIALIZED {amenity_versions},
now AS (SELECT listing_id, number, unnest(labels) AS amenity, true AS has FROM versions),
before AS (SELECT listing_id, number + 1 AS number, amenity, true AS had FROM now)
SELECT listing_id, valid_from AS change_at, amenity,
       CASE WHEN number = 1 THEN 'initial' WHEN has THEN 'added' ELSE 'removed' END AS change_type
FROM (FROM now FULL JOIN before USING (listing_id, number, amenity))
JOIN versions USING (listing_id, number)
WHERE has IS NULL OR had IS NULL
