-- Five free-text values of each listing row, before and after tidying.
SELECT *, {tidy text=raw_value} AS clean_value
FROM (
    SELECT id AS listing_id,
           unnest(['listing_name', 'host_name', 'host_location', 'neighborhood', 'property_type']) AS column_name,
           unnest([listing_name, host_name, host_location, neighborhood, property_type]) AS raw_value
    FROM listings
)
