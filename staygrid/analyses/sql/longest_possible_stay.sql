-- The best availability window among the days with a lockbox and a first aid kit.
WITH equipped_days AS (FROM {days_with_amenities} WHERE list_has_all(labels, ['lockbox', 'first aid kit']))
SELECT DISTINCT ON (listing_id) * EXCLUDE (minimum_nights, open_value, too_short),
       least(available_days, maximum_nights) AS longest_possible_stay_days
FROM {availability_windows calendar_daily=equipped_days}
ORDER BY listing_id, longest_possible_stay_days DESC, available_from
