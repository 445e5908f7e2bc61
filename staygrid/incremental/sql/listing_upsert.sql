-- The newest export of each listing, and the stored rows of listings that have none.
WITH winners AS (
    SELECT DISTINCT ON (listing_id) * EXCLUDE (raw), raw.update_id, raw.exported_at
    FROM {parsed_listings listings=listing_updates}
    ORDER BY listing_id, raw.exported_at DESC, raw.update_id DESC
)
FROM winners
UNION ALL BY NAME
FROM {listings_clean} ANTI JOIN winners USING (listing_id)
