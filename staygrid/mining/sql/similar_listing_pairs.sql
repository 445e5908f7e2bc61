-- Every two listings of a neighborhood, compared.
WITH sets AS MATERIALIZED (
    SELECT listing_id, host_neighborhood, list(amenity) AS labels
    FROM {offered_amenities} JOIN {listing_neighborhoods} USING (listing_id)
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, host_neighborhood,
       len(list_intersect(a.labels, b.labels))::INTEGER AS shared_count,
       shared_count / (len(a.labels) + len(b.labels) - shared_count) AS similarity
FROM sets AS a JOIN sets AS b USING (host_neighborhood)
WHERE a.listing_id < b.listing_id AND similarity >= 0.8
