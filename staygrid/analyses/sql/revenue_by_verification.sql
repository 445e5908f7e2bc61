-- Every calendar day counted once for every verification method.
WITH verified AS (FROM {verifications_long} WHERE host_verification IS NOT NULL)
SELECT host_verification, list_contains(methods, host_verification) AS has_method,
       count(DISTINCT listing_id) AS listing_count, count(*) AS listing_days,
       avg(is_reserved::INTEGER) AS occupancy, sum(earned)::BIGINT AS revenue
FROM {located_days}
LEFT JOIN (SELECT listing_id, list(host_verification) AS methods FROM verified GROUP BY ALL) USING (listing_id),
     (SELECT DISTINCT host_verification FROM verified)
GROUP BY ALL
