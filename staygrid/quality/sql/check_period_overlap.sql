-- The periods that start no later than the one before them ends.
SELECT * EXCLUDE (labels),
       lag(valid_to) OVER (PARTITION BY listing_id ORDER BY valid_from, valid_to DESC) AS previous_valid_to
FROM {amenity_states}
WHERE valid_from IS NOT NULL
QUALIFY previous_valid_to >= valid_from
