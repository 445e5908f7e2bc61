-- The rows of every model as JSON, searched for nulls in the required columns.
WITH model_rows AS (
              SELECT 'listings_clean' AS model, listing_id, to_json(r) AS content FROM {listings_clean} AS r
    UNION ALL SELECT 'verifications_long', listing_id, to_json(r) FROM {verifications_long} AS r
    UNION ALL SELECT 'verifications_wide', listing_id, to_json(r)
              FROM (SELECT DISTINCT listing_id FROM {verifications_long}) AS r
    UNION ALL SELECT 'listing_dimension', listing_id, to_json(r) FROM {listings_clean} AS r
    UNION ALL SELECT 'calendar_clean', listing_id, to_json(r) FROM {calendar_clean} AS r
    UNION ALL SELECT 'calendar_daily', listing_id, to_json(r) FROM {calendar_daily} AS r
    UNION ALL SELECT 'amenity_changes_clean', listing_id, to_json(r) FROM {amenity_changes_clean} AS r
    UNION ALL SELECT 'amenity_history', listing_id, to_json(r) FROM {amenity_history} AS r
    UNION ALL SELECT 'amenities_long', listing_id, to_json(r) FROM {amenities_long} AS r
    UNION ALL SELECT 'amenities_standardized', listing_id, to_json(r) FROM {amenities_standardized} AS r
    UNION ALL SELECT 'amenities_wide', listing_id, to_json(r) FROM {amenity_states} AS r
    UNION ALL SELECT 'listings_daily_mart', listing_id, to_json(r) FROM {mart_digest} AS r
)
SELECT model, column_name, listing_id, count(*) AS null_rows
FROM model_rows JOIN {required_columns} USING (model)
WHERE json_extract_string(content, column_name) IS NULL
GROUP BY ALL
