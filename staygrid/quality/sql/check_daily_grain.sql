-- The days with several rows in either calendar model.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'calendar_clean' AS model, listing_id, calendar_date FROM {calendar_clean}
    UNION ALL
    SELECT 'calendar_daily', listing_id, calendar_date FROM {calendar_daily}
)
GROUP BY ALL HAVING row_count > 1
