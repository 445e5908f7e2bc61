-- The mart of the sound records of the CSV delivery.
WITH delivered_listings AS MATERIALIZED {load_listings_csv},
delivered_calendar AS MATERIALIZED {load_calendar_csv},
delivered_changes AS MATERIALIZED {load_amenities_csv}
FROM {mart_digest listings=delivered_listings listing_calendar=delivered_calendar amenities_changelog=delivered_changes}
