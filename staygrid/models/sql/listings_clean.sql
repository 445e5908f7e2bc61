-- The cleaned listing export.
SELECT * EXCLUDE (raw) FROM {parsed_listings}
