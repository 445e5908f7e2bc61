-- Each available day belongs to the run of the latest available day whose eve is not available.
WITH open_days AS MATERIALIZED (FROM {calendar_daily} WHERE is_available),
first_days AS (
    SELECT day.* FROM open_days AS day
    ANTI JOIN open_days AS eve ON eve.listing_id = day.listing_id AND eve.calendar_date = day.calendar_date - 1
)
SELECT opening.listing_id, opening.calendar_date AS available_from, max(day.calendar_date) AS available_to,
       count(*) AS available_days, opening.minimum_nights, opening.maximum_nights,
       coalesce(sum(day.nightly_price), 0)::BIGINT AS open_value,
       coalesce(opening.minimum_nights > count(*), false) AS too_short
FROM open_days AS day
ASOF JOIN first_days AS opening ON day.listing_id = opening.listing_id AND day.calendar_date >= opening.calendar_date
GROUP BY opening.listing_id, opening.calendar_date, opening.minimum_nights, opening.maximum_nights
