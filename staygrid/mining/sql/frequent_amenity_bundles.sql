-- Every listing's bundles of up to four amenities that are each frequent alone, counted.
WITH RECURSIVE offered AS MATERIALIZED {offered_amenities},
market AS (SELECT count(DISTINCT listing_id) AS total FROM offered),
common AS MATERIALIZED (
    SELECT listing_id, amenity, count(*) OVER (PARTITION BY amenity) / total AS share
    FROM offered, market
    QUALIFY 100 * count(*) OVER (PARTITION BY amenity) >= 15 * total
), bundles(listing_id, amenities, by_chance) AS (
    SELECT listing_id, [amenity], share FROM common
    UNION ALL
    SELECT listing_id, list_append(amenities, amenity), by_chance * share
    FROM bundles JOIN common USING (listing_id)
    WHERE amenity > amenities[-1] AND len(amenities) < 4
)
SELECT amenities, len(amenities)::INTEGER AS bundle_size, count(*) AS listing_count,
       count(*) / total AS support, support / min(by_chance) AS lift
FROM bundles, market
WHERE len(amenities) > 1
GROUP BY amenities, total
HAVING 100 * count(*) >= 15 * total
