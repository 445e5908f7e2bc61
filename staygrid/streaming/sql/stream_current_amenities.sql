-- Each listing's last version.
SELECT listing_id, valid_from AS changed_at, labels AS amenities, number AS version_count
FROM {amenity_versions}
WHERE number = last_number
