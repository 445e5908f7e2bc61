-- The monthly revenue of the calendar after all updates.
FROM {monthly_revenue_by_amenity calendar_daily=calendar_upsert}
