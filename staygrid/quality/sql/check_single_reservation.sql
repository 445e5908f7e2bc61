-- The days with several reservations.
FROM {calendar_daily} WHERE len(reservation_ids) > 1
