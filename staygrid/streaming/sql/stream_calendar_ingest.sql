-- Each calendar update once, marked if it took more than three days to arrive.
SELECT *, received_at > updated_at + INTERVAL 72 HOURS AS is_late FROM {calendar_updates_clean}
