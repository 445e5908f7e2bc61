-- The records of each listing and date merged into one row.
SELECT listing_id, calendar_date, min(is_available) AS is_available,
       len(list_distinct(list(reservation_id))) AS reservation_count,
       nullif(list_sort(list_distinct(list(reservation_id))), []) AS reservation_ids,
       max(COLUMNS(['nightly_price', 'minimum_nights', 'maximum_nights']))
FROM {calendar_clean}
GROUP BY ALL
