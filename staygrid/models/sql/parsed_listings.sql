-- The listing rows that have an id, with their cleaned attributes followed by the raw row.
WITH located AS (
    SELECT raw, raw.*, {tidy text=host_location} AS place, string_split(place, ', ') AS pieces
    FROM {listings} AS raw
    WHERE id IS NOT NULL
)
SELECT id AS listing_id, {tidy text=listing_name} AS listing_name, host_id, {tidy text=host_name} AS host_name,
       host_since::DATE AS host_since, place AS host_location,
       if(len(pieces) = 3, pieces[1], NULL) AS host_city,
       if(len(pieces) = 3, pieces[2], known.state) AS host_state,
       if(len(pieces) = 3, pieces[3], known.country) AS host_country,
       {tidy text=neighborhood} AS host_neighborhood, {tidy text=property_type} AS property_type,
       (room_type ILIKE '%entire%') IS TRUE AS is_entire_property,
       (room_type ILIKE '%private%') IS TRUE AS is_private_room,
       accommodates AS accommodates_count,
       try_cast(regexp_extract(bathrooms_text, '\d+(\.\d+)?') AS DOUBLE) AS bathroom_count,
       bedrooms AS bedrooms_count, beds AS beds_count,
       try_cast(regexp_extract(translate(price, '$,', ''), '^[\s\p{Zs}]*([+-]?[\d.]+)[\s\p{Zs}]*$', 1) AS DOUBLE)
           AS price,
       number_of_reviews AS review_count, first_review AS first_review_date, last_review AS last_review_date,
       review_scores_rating, {string_list json=host_verifications} AS host_verifications_list, raw
FROM located
LEFT JOIN (
    VALUES ('massachusetts', 'Massachusetts', 'United States'),
           ('united states', NULL, 'United States'),
           ('us', NULL, 'United States')
) AS known(name, state, country) ON lower(place) = known.name
