-- The days that the mart has more than once.
SELECT listing_id, calendar_date, count(*) AS row_count FROM {listings_daily_mart} GROUP BY ALL HAVING row_count > 1
