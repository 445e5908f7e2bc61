-- The changes of known listings with their labels as lists.
SELECT listing_id, change_at, {label_list text=amenities} AS amenities_list
FROM {amenities_changelog}
WHERE listing_id IS NOT NULL
