-- The last change of each listing and time, numbered, with its standard labels.
SELECT listing_id, valid_from, valid_to, {standard_set} AS labels,
       row_number() OVER (PARTITION BY listing_id ORDER BY valid_from) AS number,
       count(*) OVER (PARTITION BY listing_id) AS last_number
FROM (
    SELECT DISTINCT ON (listing_id, valid_from) *
    FROM {amenity_history}
    WHERE valid_from IS NOT NULL
    ORDER BY listing_id, valid_from, {list_order} DESC NULLS LAST, valid_to = valid_from - INTERVAL 24 HOURS
)
