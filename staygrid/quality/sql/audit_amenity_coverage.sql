-- The days that no period with labels holds, each under the first reason that fits.
WITH history AS MATERIALIZED {amenity_history},
days AS (
    SELECT listing_id, calendar_date, min(valid_from) AS earliest, max(valid_from) AS latest,
           bool_or(calendar_date BETWEEN valid_from AND valid_to) AS is_held,
           bool_or(calendar_date BETWEEN valid_from AND valid_to AND list_count(amenities_list) > 0) AS is_covered
    FROM {calendar_daily} LEFT JOIN history USING (listing_id)
    GROUP BY ALL
)
SELECT listing_id,
       CASE WHEN earliest IS NULL THEN 'no_history'
            WHEN calendar_date < earliest THEN 'before_first_change'
            WHEN is_held THEN 'no_labels'
            WHEN calendar_date > DATE '2022-07-31' AND calendar_date >= latest THEN 'after_as_of'
            ELSE 'between_periods'
       END AS reason,
       count(*) AS day_count, min(calendar_date) AS first_date, max(calendar_date) AS last_date
FROM days
WHERE is_covered IS NOT TRUE
GROUP BY ALL
