-- The least neighborhood that each listing's rows name.
SELECT listing_id, min(host_neighborhood) AS host_neighborhood FROM {listings_clean} GROUP BY ALL
