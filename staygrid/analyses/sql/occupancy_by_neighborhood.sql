-- Each neighborhood's months, each joined to the one before.
WITH months AS MATERIALIZED (
    SELECT host_neighborhood, calendar_month, count(DISTINCT listing_id) AS listing_count, count(*) AS listing_days,
           count(*) FILTER (is_reserved) AS reserved_days, count(*) FILTER (is_available) AS available_days,
           sum(earned)::BIGINT AS revenue, avg(is_reserved::INTEGER) AS occupancy,
           avg(nightly_price) FILTER (is_reserved) AS avg_daily_rate
    FROM {located_days}
    GROUP BY ALL
)
SELECT this.*, this.revenue - before.revenue AS revenue_change
FROM months AS this
LEFT JOIN months AS before
    ON before.host_neighborhood IS NOT DISTINCT FROM this.host_neighborhood
   AND before.calendar_month + INTERVAL 1 MONTH = this.calendar_month
