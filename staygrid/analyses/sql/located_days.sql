-- Each calendar day with its month, what it earned, and its listing's neighborhood if there is one.
SELECT *, date_trunc('month', calendar_date)::DATE AS calendar_month, reservation_count > 0 AS is_reserved,
       coalesce(if(is_reserved, nightly_price, 0), 0) AS earned
FROM {calendar_daily} LEFT JOIN {listing_neighborhoods} USING (listing_id)
