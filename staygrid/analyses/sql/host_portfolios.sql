-- Hosts ranked by the revenue of their listings.
WITH portfolios AS (
    SELECT host_id, count(DISTINCT listing_id) AS listing_count, count(calendar_date) AS listing_days,
           count(*) FILTER (is_reserved) AS reserved_days, coalesce(sum(earned), 0)::BIGINT AS revenue
    FROM (SELECT id AS listing_id, min(host_id) AS host_id FROM listings WHERE id IS NOT NULL GROUP BY id)
    LEFT JOIN {located_days} USING (listing_id)
    WHERE host_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       sum(revenue) OVER (ORDER BY revenue DESC) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM portfolios
