-- The standard labels of all export rows of each listing.
SELECT DISTINCT id AS listing_id, unnest({standard_set}) AS amenity
FROM (SELECT id, {label_list text=amenities} AS amenities_list FROM listings)
WHERE id IS NOT NULL
