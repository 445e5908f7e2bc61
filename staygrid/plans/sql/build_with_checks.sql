-- The outcome of a checked build of the CSV delivery.
WITH delivered_listings AS MATERIALIZED {load_listings_csv},
delivered_calendar AS MATERIALIZED {load_calendar_csv},
delivered_changes AS MATERIALIZED {load_amenities_csv}
FROM {gated_build_status
      listings=delivered_listings listing_calendar=delivered_calendar amenities_changelog=delivered_changes}
