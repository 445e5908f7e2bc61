-- Revenue per month and air conditioning. The share is rounded in whole numbers, so halves are exact.
WITH sides AS (
    SELECT date_trunc('month', calendar_date)::DATE AS revenue_month,
           list_contains(known_labels, 'air conditioning') AS air_conditioning,
           sum(if(reservation_count = 0, 0, nightly_price)) AS part
    FROM {days_with_amenities}
    GROUP BY ALL
), months AS (
    SELECT revenue_month, sum(part) AS whole FROM sides GROUP BY ALL
)
SELECT revenue_month, air_conditioning, part::BIGINT AS total_revenue, whole::BIGINT AS monthly_total_revenue,
       sign(part * whole) * ((20000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0)) / 100
           AS perc_monthly_total_rev
FROM sides JOIN months USING (revenue_month)
