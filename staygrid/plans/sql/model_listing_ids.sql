-- One row for each row of each model.
          SELECT 'listings_clean' AS model, listing_id FROM {listings_clean}
UNION ALL SELECT 'verifications_long', listing_id FROM {verifications_long}
UNION ALL SELECT DISTINCT 'verifications_wide', listing_id FROM {verifications_long}
UNION ALL SELECT 'listing_dimension', listing_id FROM {listings_clean}
UNION ALL SELECT 'calendar_clean', listing_id FROM {calendar_clean}
UNION ALL SELECT 'calendar_daily', listing_id FROM {calendar_daily}
UNION ALL SELECT 'amenity_changes_clean', listing_id FROM {amenity_changes_clean}
UNION ALL SELECT 'amenity_history', listing_id FROM {amenity_history}
UNION ALL SELECT 'amenities_long', listing_id FROM {amenities_long}
UNION ALL SELECT 'amenities_standardized', listing_id FROM {amenities_standardized}
UNION ALL SELECT 'amenities_wide', listing_id FROM {amenity_states}
UNION ALL SELECT 'listings_daily_mart', listing_id FROM {listings_daily_mart}
