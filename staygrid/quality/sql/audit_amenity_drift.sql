-- The labels in only one of a listing's export and its last version.
WITH last_versions AS (
    FROM {amenity_history}
    WHERE valid_from IS NOT NULL AND listing_id IN (SELECT id FROM listings)
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY valid_from DESC, {list_order} DESC NULLS LAST) = 1
), labels AS (
    SELECT listing_id, unnest(amenities_list) AS amenity, 'changelog' AS side FROM last_versions
    UNION
    SELECT id, unnest({label_list text=amenities}), 'export' FROM listings SEMI JOIN last_versions ON id = listing_id
)
SELECT listing_id, amenity, min(side) AS only_in FROM labels WHERE amenity IS NOT NULL GROUP BY ALL HAVING count(*) = 1
