-- The three best earners of each neighborhood and month.
WITH earners AS (
    SELECT host_neighborhood, calendar_month AS revenue_month, listing_id,
           count(*) FILTER (is_reserved) AS reserved_days, sum(earned)::BIGINT AS revenue
    FROM {located_days}
    WHERE host_neighborhood IS NOT NULL
    GROUP BY ALL HAVING revenue > 0
)
SELECT host_neighborhood, revenue_month,
       row_number() OVER (market ORDER BY revenue DESC, listing_id)::INTEGER AS revenue_rank,
       listing_id, reserved_days, revenue, revenue / sum(revenue) OVER market AS revenue_share
FROM earners
WINDOW market AS (PARTITION BY host_neighborhood, revenue_month)
QUALIFY revenue_rank <= 3
