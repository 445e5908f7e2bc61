-- The runs of consecutive exports with the same set of labels.
WITH exports AS (
    SELECT DISTINCT ON (id, exported_at)
           id AS listing_id, exported_at, list_sort(list_distinct({label_list text=amenities})) AS amenities_list
    FROM listing_updates
    WHERE id IS NOT NULL AND amenities_list IS NOT NULL
    ORDER BY id, exported_at, update_id DESC
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY exported_at)
            - row_number() OVER (PARTITION BY listing_id, amenities_list ORDER BY exported_at) AS run
    FROM exports
)
SELECT listing_id, min(exported_at) AS valid_from,
       lead(min(exported_at)) OVER (PARTITION BY listing_id ORDER BY min(exported_at)) AS valid_until,
       amenities_list, count(*) AS export_count
FROM runs
GROUP BY listing_id, amenities_list, run
