-- The mean difference between the two dates' prices.
SELECT host_neighborhood, avg(prices[2] - prices[1]) AS avg_price_change
FROM (
    SELECT listing_id, list(nightly_price ORDER BY calendar_date) AS prices
    FROM {calendar_daily}
    WHERE calendar_date IN (DATE '2021-07-12', DATE '2022-07-11')
    GROUP BY ALL
)
JOIN (SELECT DISTINCT listing_id, host_neighborhood FROM {listings_clean}) USING (listing_id)
WHERE len(prices) = 2 AND host_neighborhood IS NOT NULL
GROUP BY ALL
