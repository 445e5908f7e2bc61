-- Each period's true flags by name, with the number of its false and null flags.
WITH flags AS MATERIALIZED (SELECT * FROM {flag_column_names} WHERE family = 'amenity')
SELECT listing_id, valid_from, valid_to, list_sort(list_distinct(list(column_name))) AS true_flags,
       if(count(label) = 0, 0, (SELECT count(*) FROM flags) - count(DISTINCT label))::INTEGER AS false_flags,
       if(count(label) = 0, (SELECT count(*) FROM flags), 0)::INTEGER AS null_flags
FROM {amenities_standardized} LEFT JOIN flags ON amenity = label
GROUP BY listing_id, valid_from, valid_to
