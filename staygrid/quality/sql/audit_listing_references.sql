-- The listing ids that are not in all three raw tables.
SELECT listing_id, coalesce(a, 0) AS listing_rows, coalesce(b, 0) AS calendar_rows, coalesce(c, 0) AS change_rows
FROM (SELECT id AS listing_id, count(*) AS a FROM listings GROUP BY ALL)
FULL JOIN (SELECT listing_id, count(*) AS b FROM listing_calendar GROUP BY ALL) USING (listing_id)
FULL JOIN (SELECT listing_id, count(*) AS c FROM amenities_changelog GROUP BY ALL) USING (listing_id)
WHERE listing_id IS NOT NULL AND a + b + c IS NULL
