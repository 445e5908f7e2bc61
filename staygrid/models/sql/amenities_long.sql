-- The distinct labels of each period.
SELECT DISTINCT listing_id, unnest(amenities_list) AS amenity, valid_from, valid_to FROM {amenity_history}
