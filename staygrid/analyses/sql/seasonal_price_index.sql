-- Ten sweeps of listing levels and date effects over all priced days.
WITH RECURSIVE priced AS MATERIALIZED (
    SELECT listing_id, calendar_date, ln(nightly_price) AS y FROM {calendar_daily} WHERE nightly_price > 0
), effects(sweep, calendar_date, effect, listing_count) AS (
    SELECT 0, calendar_date, 0::DOUBLE, count(*) FROM priced GROUP BY calendar_date
    UNION ALL
    SELECT sweep + 1, calendar_date, avg(y - level), count(*)
    FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY listing_id) AS level
        FROM priced JOIN effects USING (calendar_date)
        WHERE sweep < 10
    )
    GROUP BY sweep, calendar_date
)
SELECT calendar_date, listing_count, 100 * exp(effect - first(effect) OVER (ORDER BY calendar_date)) AS price_index
FROM effects
WHERE sweep = 10
