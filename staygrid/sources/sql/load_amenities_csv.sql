-- The sound records of the delivered changelog files.
SELECT try_cast(f[1] AS BIGINT) AS listing_id, try_cast(f[2] AS TIMESTAMP) AS change_at, f[3] AS amenities
FROM {csv_verdicts}
WHERE source_table = 'amenities_changelog' AND rejected_reason IS NULL
