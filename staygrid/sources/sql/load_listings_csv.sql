-- The sound records of the delivered listing files.
SELECT try_cast(f[1] AS BIGINT) AS id, f[2] AS listing_name, try_cast(f[3] AS BIGINT) AS host_id, f[4] AS host_name,
       try_cast(f[5] AS TIMESTAMP) AS host_since, f[6] AS host_location, f[7] AS host_verifications,
       f[8] AS neighborhood, f[9] AS property_type, f[10] AS room_type, try_cast(f[11] AS INTEGER) AS accommodates,
       f[12] AS bathrooms_text, try_cast(f[13] AS INTEGER) AS bedrooms, try_cast(f[14] AS INTEGER) AS beds,
       f[15] AS amenities, f[16] AS price, try_cast(f[17] AS INTEGER) AS number_of_reviews,
       try_cast(f[18] AS DATE) AS first_review, try_cast(f[19] AS DATE) AS last_review,
       try_cast(f[20] AS DOUBLE) AS review_scores_rating
FROM {csv_verdicts}
WHERE source_table = 'listings' AND rejected_reason IS NULL
