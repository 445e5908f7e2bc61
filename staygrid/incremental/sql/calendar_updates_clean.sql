-- Each calendar update once, cleaned, with its id and times.
SELECT DISTINCT raw.update_id, * EXCLUDE (raw), raw.updated_at, raw.received_at
FROM {parsed_calendar listing_calendar=calendar_updates}
