-- Each calendar day with each row of its listing, three amenity flags and the counts of true flags.
SELECT listing_id, calendar_date, is_available, reservation_count, reservation_ids, nightly_price,
       minimum_nights, maximum_nights,
       listing.* EXCLUDE (listing_id, host_verifications_list) RENAME (price AS listing_price),
       coalesce(methods, 0)::INTEGER AS verification_flags_true,
       valid_from AS amenities_valid_from, valid_to AS amenities_valid_to,
       list_contains(known_labels, 'air conditioning') AS air_conditioning,
       list_contains(known_labels, 'first aid kit') AS first_aid_kit,
       list_contains(known_labels, 'lockbox') AS lockbox,
       coalesce(len(labels), 0)::INTEGER AS amenity_flags_true
FROM {days_with_amenities}
LEFT JOIN {listings_clean} AS listing USING (listing_id)
LEFT JOIN (
    SELECT listing_id, count(DISTINCT host_verification) AS methods FROM {verifications_long} GROUP BY ALL
) USING (listing_id)
