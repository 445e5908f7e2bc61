-- The columns of each model that must not be null.
SELECT model, unnest(['listing_id'] || others) AS column_name
FROM (
    VALUES ('listings_clean', ['host_id']), ('verifications_long', ['host_id', 'host_verification']),
           ('verifications_wide', []), ('listing_dimension', ['host_id']),
           ('calendar_clean', ['calendar_date', 'is_available']),
           ('calendar_daily', ['calendar_date', 'is_available', 'reservation_count']),
           ('amenity_changes_clean', ['change_at']),
           ('amenity_history', ['snapshot_key', 'valid_from', 'valid_to']),
           ('amenities_long', ['amenity', 'valid_from', 'valid_to']),
           ('amenities_standardized', ['amenity', 'valid_from', 'valid_to']),
           ('amenities_wide', ['valid_from', 'valid_to']),
           ('listings_daily_mart', ['calendar_date', 'is_available', 'reservation_count'])
) AS declared(model, others)
