-- A few columns of the mart from each of its sources.
SELECT listing_id, calendar_date, is_available, reservation_count, nightly_price, host_id, host_neighborhood,
       listing_price, verification_flags_true, amenities_valid_from, amenities_valid_to, air_conditioning,
       amenity_flags_true
FROM {listings_daily_mart}
