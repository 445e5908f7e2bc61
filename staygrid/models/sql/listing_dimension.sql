-- The cleaned listings with their folded verification flags, all null where there are none.
SELECT listing.* EXCLUDE (host_verifications_list), coalesce(true_flags, []) AS true_flags,
       coalesce(false_flags, 0) AS false_flags,
       coalesce(null_flags, (SELECT count(DISTINCT host_verification) FROM {verifications_long}))::INTEGER
           AS null_flags
FROM {listings_clean} AS listing LEFT JOIN {verifications_wide} USING (listing_id)
