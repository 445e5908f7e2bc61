-- The calendar rows that have both keys, with their cleaned values followed by the raw row.
SELECT listing_id, calendar_date, CASE available WHEN 't' THEN true WHEN 'f' THEN false END AS is_available,
       try_cast(regexp_extract({tidy text=reservation_id}, '^ ?([+-]?\d+) ?$', 1) AS BIGINT) AS reservation_id,
       price AS nightly_price, minimum_nights, maximum_nights, raw
FROM {listing_calendar} AS raw
WHERE listing_id IS NOT NULL AND calendar_date IS NOT NULL
