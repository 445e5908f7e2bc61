-- The mart of the listings, days and changes that break no check.
WITH sound_listings AS (
    FROM {listings_clean}
    WHERE listing_id IN (SELECT id FROM listings GROUP BY id HAVING count(*) = 1)
      AND listing_id NOT IN (SELECT listing_id FROM {check_listing_metrics})
      AND listing_id NOT IN (SELECT listing_id FROM {check_review_dates})
      AND host_id IS NOT NULL
      AND (list_count(host_verifications_list) < len(host_verifications_list)) IS NOT TRUE
), known_records AS (
    FROM {calendar_clean} WHERE is_available IS NOT NULL
), known_days AS {calendar_daily calendar_clean=known_records},
sound_days AS (
    FROM known_days
    EXCEPT FROM {check_single_reservation calendar_daily=known_days}
    EXCEPT FROM {check_night_limits calendar_daily=known_days}
), sound_changes AS (
    FROM {amenity_changes_clean}
    WHERE change_at <= TIMESTAMP '2022-07-31' AND (list_count(amenities_list) < len(amenities_list)) IS NOT TRUE
    QUALIFY (
        lead(change_at) OVER (PARTITION BY listing_id ORDER BY change_at, {list_order} NULLS FIRST)
        < change_at + INTERVAL 24 HOURS
    ) IS NOT TRUE
)
FROM {mart_digest listings_clean=sound_listings calendar_daily=sound_days amenity_changes_clean=sound_changes}
