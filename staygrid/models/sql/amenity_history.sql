-- Each change with its key and its validity period.
SELECT md5(listing_id || '|' || change_at) AS snapshot_key, listing_id, amenities_list, change_at AS valid_from,
       coalesce(lead(change_at - INTERVAL 24 HOURS) OVER in_order, TIMESTAMP '2022-07-31') AS valid_to
FROM {amenity_changes_clean}
WINDOW in_order AS (PARTITION BY listing_id ORDER BY change_at NULLS LAST, {list_order} NULLS FIRST)
