-- The values that repeat in the four columns declared unique.
WITH keys(model, column_name, repeated_value) AS (
              SELECT 'listings_clean', 'listing_id', listing_id::VARCHAR FROM {listings_clean}
    UNION ALL SELECT 'verifications_wide', 'listing_id', listing_id::VARCHAR FROM {verifications_wide}
    UNION ALL SELECT 'listing_dimension', 'listing_id', listing_id::VARCHAR FROM {listing_dimension}
    UNION ALL SELECT 'amenity_history', 'snapshot_key', snapshot_key FROM {amenity_history}
)
SELECT *, count(*) AS row_count FROM keys WHERE repeated_value IS NOT NULL GROUP BY ALL HAVING row_count > 1
