-- The days whose amenity state differs once the later changes are in the changelog.
SELECT listing_id, calendar_date, old.valid_from AS old_valid_from, new.valid_from AS new_valid_from,
       len([l FOR l IN coalesce(new.labels, []) IF list_contains(old.labels, l) IS NOT TRUE])::INTEGER AS gained,
       len([l FOR l IN coalesce(old.labels, []) IF list_contains(new.labels, l) IS NOT TRUE])::INTEGER AS lost
FROM {days_with_amenities} AS old
JOIN {days_with_amenities amenity_history=amenity_history_merge} AS new USING (listing_id, calendar_date)
WHERE old_valid_from IS DISTINCT FROM new_valid_from OR gained + lost > 0
