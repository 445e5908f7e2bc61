-- Every calendar date joined to all the amenity states that hold it.
WITH holding AS (
    SELECT calendar_date, labels, count(*) OVER (PARTITION BY calendar_date) AS known_listings
    FROM (SELECT DISTINCT calendar_date FROM {calendar_clean})
    JOIN {amenity_states} ON calendar_date BETWEEN valid_from AND valid_to
    WHERE len(labels) > 0
)
SELECT calendar_date, amenity, count(*) AS listing_count, known_listings, count(*) / known_listings AS adoption
FROM (SELECT calendar_date, known_listings, unnest(labels) AS amenity FROM holding)
GROUP BY calendar_date, amenity, known_listings
