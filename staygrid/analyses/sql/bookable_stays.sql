-- Every check-in day joined to the free nights of its week.
WITH days AS MATERIALIZED {calendar_daily}
SELECT arrival.listing_id, arrival.calendar_date AS check_in, arrival.calendar_date + 7 AS check_out,
       if(count(night.nightly_price) = 7, sum(night.nightly_price), NULL)::BIGINT AS total_price
FROM days AS arrival, range(7) AS week(later)
JOIN days AS night
    ON night.listing_id = arrival.listing_id AND night.calendar_date = arrival.calendar_date + later::INTEGER
WHERE night.is_available AND night.reservation_count = 0
  AND 7 BETWEEN coalesce(arrival.minimum_nights, 7) AND coalesce(arrival.maximum_nights, 7)
  AND arrival.listing_id IN (SELECT id FROM listings WHERE accommodates >= 4)
GROUP BY arrival.listing_id, arrival.calendar_date
HAVING count(*) = 7
