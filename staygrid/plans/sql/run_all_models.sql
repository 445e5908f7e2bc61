-- The size of each model.
WITH flags AS (
    SELECT (SELECT count(DISTINCT amenity) FROM {amenities_standardized}) AS amenities,
           (SELECT count(DISTINCT host_verification) FROM {verifications_long}) AS methods
)
SELECT model, stored_as, count(listing_id) AS row_count, count(DISTINCT listing_id) AS listing_count,
       CASE WHEN model = 'amenities_wide' THEN amenities
            WHEN model IN ('verifications_wide', 'listing_dimension') THEN methods
            WHEN model = 'listings_daily_mart' THEN amenities + methods
            ELSE 0
       END::INTEGER AS flag_columns
FROM {model_list} LEFT JOIN {model_listing_ids} USING (model), flags
GROUP BY ALL
