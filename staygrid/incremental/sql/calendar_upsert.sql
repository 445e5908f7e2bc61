-- The newest update of each night, and the stored days that have none.
WITH winners AS MATERIALIZED (
    SELECT DISTINCT ON (listing_id, calendar_date) *
    FROM {calendar_updates_clean}
    ORDER BY listing_id, calendar_date, updated_at DESC, update_id DESC
)
SELECT day.*, update_id, updated_at
FROM {calendar_daily calendar_clean=winners} AS day JOIN winners USING (listing_id, calendar_date)
UNION ALL BY NAME
FROM {calendar_daily} ANTI JOIN winners USING (listing_id, calendar_date)
