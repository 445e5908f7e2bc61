-- Every day counted once for each of its amenities.
WITH days AS MATERIALIZED {located_days calendar_daily=days_with_amenities}
SELECT calendar_month AS revenue_month, amenity, count(*) AS listing_days,
       count(*) FILTER (is_reserved) AS reserved_days, sum(earned)::BIGINT AS revenue,
       revenue / nullif(any_value(whole), 0) AS revenue_share
FROM (SELECT calendar_month, is_reserved, earned, unnest(labels) AS amenity FROM days)
JOIN (SELECT calendar_month, sum(earned) AS whole FROM days GROUP BY ALL) USING (calendar_month)
GROUP BY calendar_month, amenity
