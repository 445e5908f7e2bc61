-- The sound records of the delivered calendar files.
SELECT try_cast(f[1] AS BIGINT) AS listing_id, try_cast(f[2] AS DATE) AS calendar_date, f[3] AS available,
       f[4] AS reservation_id, try_cast(f[5] AS BIGINT) AS price, try_cast(f[6] AS INTEGER) AS minimum_nights,
       try_cast(f[7] AS INTEGER) AS maximum_nights
FROM {csv_verdicts}
WHERE source_table = 'listing_calendar' AND rejected_reason IS NULL
