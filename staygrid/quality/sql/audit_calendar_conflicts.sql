-- The days whose records have more than one value in a column.
SELECT listing_id, calendar_date, count(*) AS row_count,
       count(DISTINCT nightly_price) AS price_values, count(DISTINCT minimum_nights) AS minimum_values,
       count(DISTINCT maximum_nights) AS maximum_values, count(DISTINCT is_available) AS availability_values,
       min(nightly_price) AS lowest_price, max(nightly_price) AS highest_price
FROM {calendar_clean}
GROUP BY ALL
HAVING greatest(price_values, minimum_values, maximum_values, availability_values) > 1
