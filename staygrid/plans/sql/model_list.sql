-- The models with how they are published and their step in their chain.
FROM (
    VALUES ('listings_clean', 'view', 'listings', 1), ('verifications_long', 'view', 'listings', 2),
           ('verifications_wide', 'table', 'listings', 3), ('listing_dimension', 'table', 'listings', 4),
           ('calendar_clean', 'view', 'calendar', 1), ('calendar_daily', 'table', 'calendar', 2),
           ('amenity_changes_clean', 'view', 'amenities', 1), ('amenity_history', 'table', 'amenities', 2),
           ('amenities_long', 'view', 'amenities', 3), ('amenities_standardized', 'view', 'amenities', 4),
           ('amenities_wide', 'table', 'amenities', 5), ('listings_daily_mart', 'table', 'all', 6)
) AS models(model, stored_as, chain, step)
