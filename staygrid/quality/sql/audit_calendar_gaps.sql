-- The dates between one day of a listing and its next.
SELECT listing_id, calendar_date + 1 AS gap_from,
       lead(calendar_date) OVER (PARTITION BY listing_id ORDER BY calendar_date) - 1 AS gap_to,
       (gap_to - calendar_date)::INTEGER AS missing_days
FROM {calendar_daily}
QUALIFY missing_days > 0
