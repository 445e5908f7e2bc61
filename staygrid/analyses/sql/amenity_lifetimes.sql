-- The runs of consecutive version numbers that have a label.
SELECT listing_id, amenity, min(valid_from) AS offered_from, arg_max(valid_to, number) AS offered_to,
       count(*) AS version_count, bool_or(number = last_number) AS is_current
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY listing_id, amenity ORDER BY number) AS run
    FROM (SELECT *, unnest(labels) AS amenity FROM {amenity_versions})
)
GROUP BY listing_id, amenity, run
