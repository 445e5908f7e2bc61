-- The updates whose reservation differs from that of the night's update before.
SELECT update_id, listing_id, calendar_date, updated_at,
       CASE WHEN before IS NULL THEN 'booked' WHEN reservation_id IS NULL THEN 'released' ELSE 'replaced' END
           AS event_type,
       reservation_id, before AS previous_reservation_id
FROM (
    SELECT *, lag(reservation_id) OVER (PARTITION BY listing_id, calendar_date ORDER BY updated_at, update_id) AS before
    FROM {calendar_updates_clean}
)
WHERE reservation_id IS DISTINCT FROM before
