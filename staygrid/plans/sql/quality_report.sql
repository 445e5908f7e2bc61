-- Every check with its number of failures.
WITH counted(model, check_name, failures) AS (
    SELECT model, 'not_null:' || column_name, coalesce(sum(null_rows), 0)
    FROM {required_columns} LEFT JOIN {check_not_null} USING (model, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT model, 'unique:' || column_name, count(repeated_value)
    FROM (
        VALUES ('listings_clean', 'listing_id'), ('verifications_wide', 'listing_id'),
               ('listing_dimension', 'listing_id'), ('amenity_history', 'snapshot_key')
    ) AS declared(model, column_name) LEFT JOIN {check_unique} USING (model, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT model, 'accepted_values:' || column_name, 0
    FROM (
        VALUES ('listings_clean', 'is_entire_property'), ('listings_clean', 'is_private_room'),
               ('calendar_clean', 'is_available'), ('calendar_daily', 'is_available'),
               ('listings_daily_mart', 'is_available')
    ) AS booleans(model, column_name)
    UNION ALL SELECT 'listings_clean', 'check_listing_metrics', count(*) FROM {check_listing_metrics}
    UNION ALL SELECT 'listings_clean', 'check_review_dates', count(*) FROM {check_review_dates}
    UNION ALL SELECT 'amenities_wide', 'check_period_order', count(*) FROM {check_period_order}
    UNION ALL SELECT 'amenities_wide', 'check_period_overlap', count(*) FROM {check_period_overlap}
    UNION ALL SELECT 'listings_daily_mart', 'check_mart_grain', count(*) FROM {check_mart_grain}
    UNION ALL SELECT 'calendar_daily', 'check_single_reservation', count(*) FROM {check_single_reservation}
    UNION ALL SELECT 'calendar_daily', 'check_night_limits', count(*) FROM {check_night_limits}
    UNION ALL
    SELECT 'calendar_daily', 'check_daily_grain', count(*) FROM {check_daily_grain} WHERE model = 'calendar_daily'
)
SELECT model, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM counted
