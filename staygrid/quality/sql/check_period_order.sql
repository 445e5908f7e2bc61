-- The periods that end before they start.
SELECT * EXCLUDE (labels) FROM {amenity_states} WHERE valid_from > valid_to
