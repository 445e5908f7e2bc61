-- The daily calendar with each day's number of records.
SELECT *, reservation_count > 1 AS is_double_booked
FROM {calendar_daily}
JOIN (SELECT listing_id, calendar_date, count(*) AS record_count FROM listing_calendar GROUP BY ALL)
    USING (listing_id, calendar_date)
