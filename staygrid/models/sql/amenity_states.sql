-- Each period that has labels, with the sorted set of those that are not null.
SELECT listing_id, valid_from, valid_to, list_sort(list_distinct(list(amenity))) AS labels
FROM {amenities_standardized}
GROUP BY ALL
