-- The months of the merged calendar. The number of files is left out, as it depends on the session.
SELECT date_trunc('month', calendar_date)::DATE AS calendar_month, count(*) AS row_count,
       count(*) FILTER (reservation_count > 0) AS reserved_days, count(update_id) AS updated_days,
       max(update_id) AS latest_update_id, count(*) AS stored_rows
FROM {calendar_upsert}
GROUP BY ALL
