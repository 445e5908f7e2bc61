-- The cleaned calendar records.
SELECT * EXCLUDE (raw) FROM {parsed_calendar}
