-- The distinct verification methods of each listing and host.
SELECT DISTINCT listing_id, host_id, unnest(host_verifications_list) AS host_verification FROM {listings_clean}
