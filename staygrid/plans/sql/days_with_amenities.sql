-- Each calendar day with the bounds and labels of the amenity state that holds its midnight.
SELECT day.*, valid_from, valid_to, labels, nullif(labels, []) AS known_labels
FROM {calendar_daily} AS day
LEFT JOIN {amenity_states} AS state
    ON state.listing_id = day.listing_id AND valid_from <= calendar_date AND calendar_date <= valid_to
