-- The raw texts that cleaning turns into null although they don't stand for a missing value.
WITH parsed AS MATERIALIZED {parsed_listings},
lost(source_table, column_name, raw_value, listing_id) AS (
    SELECT 'listings', 'bathrooms_text', raw.bathrooms_text, listing_id FROM parsed WHERE bathroom_count IS NULL
    UNION ALL
    SELECT 'listings', 'price', raw.price, listing_id FROM parsed WHERE price IS NULL
    UNION ALL
    SELECT 'listings', 'host_verifications', raw.host_verifications, listing_id
    FROM parsed WHERE NOT json_valid(raw.host_verifications)
    UNION ALL
    SELECT 'listing_calendar', 'reservation_id', written, listing_id
    FROM (SELECT *, raw.reservation_id AS written FROM {parsed_calendar})
    WHERE reservation_id IS NULL AND {tidy text=written} <> 'NULL'
    UNION ALL
    SELECT 'amenities_changelog', 'amenities', amenities, listing_id
    FROM amenities_changelog WHERE listing_id IS NOT NULL AND NOT json_valid(lower({tidy text=amenities}))
)
SELECT source_table, column_name, raw_value, count(*) AS row_count, min(listing_id) AS first_listing_id
FROM lost
WHERE raw_value IS NOT NULL
GROUP BY ALL
