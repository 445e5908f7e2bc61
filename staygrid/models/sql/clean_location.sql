-- The host locations with their pieces and row counts.
SELECT host_location, host_city, host_state, host_country, count(*) AS row_count FROM {listings_clean} GROUP BY ALL
