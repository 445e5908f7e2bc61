-- Every timely booking counted in each of its seven windows.
SELECT updated_at::DATE - back::INTEGER AS window_start, host_neighborhood, count(*) AS night_count,
       coalesce(sum(nightly_price), 0)::BIGINT AS booked_value, avg(calendar_date - updated_at::DATE) AS avg_lead_days
FROM {stream_calendar_ingest} LEFT JOIN {listing_neighborhoods} USING (listing_id), range(7) AS week(back)
WHERE reservation_id IS NOT NULL AND NOT is_late
GROUP BY ALL
