-- Every addition joined to its listing's priced days.
WITH around AS (
    SELECT *, calendar_date - change_at::DATE BETWEEN -28 AND -1 AS is_before,
           calendar_date - change_at::DATE BETWEEN 1 AND 28 AS is_after
    FROM {amenity_deltas} JOIN {located_days} USING (listing_id)
    WHERE change_type = 'added' AND nightly_price > 0
), additions AS (
    SELECT amenity, avg(nightly_price) FILTER (is_before) AS price_before,
           avg(nightly_price) FILTER (is_after) AS price_after,
           avg(is_reserved::INTEGER) FILTER (is_before) AS occupancy_before,
           avg(is_reserved::INTEGER) FILTER (is_after) AS occupancy_after
    FROM around
    GROUP BY listing_id, change_at, amenity
    HAVING count(*) FILTER (is_before) >= 14 AND count(*) FILTER (is_after) >= 14
)
SELECT amenity, count(*) AS addition_count, avg(COLUMNS(* EXCLUDE (amenity))) FROM additions GROUP BY amenity
