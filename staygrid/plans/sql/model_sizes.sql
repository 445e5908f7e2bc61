-- The rows, listings and true flags of each model.
WITH sizes AS (
    SELECT model, count(listing_id) AS row_count, count(DISTINCT listing_id) AS listing_count
    FROM {model_list} LEFT JOIN {model_listing_ids} USING (model)
    GROUP BY ALL
), flags AS (
              SELECT 'amenities_wide' AS model, sum(len(true_flags)) AS total FROM {amenities_wide}
    UNION ALL SELECT 'verifications_wide', sum(len(true_flags)) FROM {verifications_wide}
    UNION ALL SELECT 'listing_dimension', sum(len(true_flags)) FROM {listing_dimension}
    UNION ALL SELECT 'listings_daily_mart', sum(verification_flags_true + amenity_flags_true) FROM {listings_daily_mart}
)
SELECT sizes.*, coalesce(total, 0)::BIGINT AS true_flag_count FROM sizes LEFT JOIN flags USING (model)
