-- The availability and room type values outside their lists.
SELECT 'listing_calendar' AS source_table, 'available' AS column_name, available AS raw_value, count(*) AS row_count
FROM listing_calendar WHERE available NOT IN ('t', 'f') GROUP BY ALL
UNION ALL
SELECT 'listings', 'room_type', room_type, count(*)
FROM listings WHERE room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room') GROUP BY ALL
