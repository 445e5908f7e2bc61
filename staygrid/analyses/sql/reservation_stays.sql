-- The nights of each reservation, summed up.
WITH nights AS (
    SELECT listing_id, reservation_id, calendar_date, max(nightly_price) AS price,
           count(*) OVER (PARTITION BY listing_id, calendar_date) AS guests
    FROM {calendar_clean}
    WHERE reservation_id IS NOT NULL
    GROUP BY listing_id, reservation_id, calendar_date
)
SELECT listing_id, reservation_id, min(calendar_date) AS first_night, max(calendar_date) AS last_night,
       count(*) AS night_count, last_night - first_night + 1 - night_count AS missing_nights,
       coalesce(sum(price), 0)::BIGINT AS stay_value, count(*) FILTER (guests > 1) AS shared_nights
FROM nights
GROUP BY listing_id, reservation_id
