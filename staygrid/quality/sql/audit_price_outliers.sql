-- The prices that are not positive or are five times off their listing's median.
SELECT listing_id, calendar_date, nightly_price,
       median(nightly_price) FILTER (nightly_price > 0) OVER (PARTITION BY listing_id) AS median_price,
       CASE WHEN nightly_price <= 0 THEN 'not_positive'
            WHEN nightly_price > 5 * median_price THEN 'high'
            WHEN 5 * nightly_price < median_price THEN 'low'
       END AS reason
FROM {calendar_daily}
QUALIFY reason IS NOT NULL
