-- All the listings that each listing reaches through links.
WITH RECURSIVE described AS MATERIALIZED (
    SELECT id, host_id, lower({tidy text=listing_name}) AS name, {tidy text=neighborhood} AS place,
           list_sort(list_distinct({label_list text=amenities})) AS labels
    FROM listings
    WHERE id IS NOT NULL
), links(here, there) AS MATERIALIZED (
    SELECT a.id, b.id FROM described AS a JOIN described AS b USING (host_id, name)
    UNION ALL
    SELECT a.id, b.id FROM described AS a JOIN described AS b USING (place, labels) WHERE len(labels) >= 10
), reached(listing_id, other) AS (
    SELECT id, id FROM described
    UNION
    SELECT listing_id, there FROM reached JOIN links ON other = here
)
SELECT listing_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
