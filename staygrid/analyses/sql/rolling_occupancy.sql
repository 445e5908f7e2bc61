-- Each day with the totals of the thirty dates that end on it.
SELECT listing_id, calendar_date, count(*) OVER span AS known_days,
       count(*) FILTER (is_reserved) OVER span AS reserved_days, (sum(earned) OVER span)::BIGINT AS revenue,
       reserved_days / known_days AS occupancy
FROM {located_days}
WINDOW span AS (PARTITION BY listing_id ORDER BY calendar_date RANGE INTERVAL 29 DAYS PRECEDING)
