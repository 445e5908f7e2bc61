-- The history of the changelog together with each update once.
WITH changes AS (
    SELECT *, {label_list text=amenities} AS amenities_list
    FROM (FROM amenities_changelog UNION ALL BY NAME SELECT DISTINCT * FROM amenity_updates)
    WHERE listing_id IS NOT NULL
)
SELECT md5(listing_id || '|' || change_at) AS snapshot_key, listing_id, amenities_list, change_at AS valid_from,
       coalesce(lead(change_at - INTERVAL 24 HOURS) OVER in_order, TIMESTAMP '2022-07-31') AS valid_to, update_id
FROM changes
WINDOW in_order AS (
    PARTITION BY listing_id ORDER BY change_at NULLS LAST, {list_order} NULLS FIRST, update_id NULLS FIRST
)
