-- The labels of each period under their standard names.
SELECT * REPLACE (unnest({standard_labels label=amenity}) AS amenity) FROM {amenities_long}
