-- Each delivered record with its table and its first fault, if it has one.
WITH declared(dataset, source_table, layout) AS (
    VALUES
    ('LISTINGS', 'listings',
     ['id bigint', 'listing_name string', 'host_id bigint', 'host_name string', 'host_since timestamp_ntz',
      'host_location string', 'host_verifications string', 'neighborhood string', 'property_type string',
      'room_type string', 'accommodates int', 'bathrooms_text string', 'bedrooms int', 'beds int',
      'amenities string', 'price string', 'number_of_reviews int', 'first_review date', 'last_review date',
      'review_scores_rating double']),
    ('CALENDAR', 'listing_calendar',
     ['listing_id bigint', 'calendar_date date', 'available string', 'reservation_id string', 'price bigint',
      'minimum_nights int', 'maximum_nights int']),
    ('AMENITIES_CHANGELOG', 'amenities_changelog', ['listing_id bigint', 'change_at timestamp_ntz', 'amenities string'])
)
SELECT source_table, fields AS f,
       if(len(fields) <> len(layout), 'not ' || len(layout) || ' fields', (
           SELECT arg_min(replace(entry, ' ', ' is no '), list_position(layout, entry))
           FROM (
               SELECT *, replace(split_part(entry, ' ', 2), '_ntz', '') AS kind
               FROM (SELECT unnest(fields) AS value, unnest(layout) AS entry)
           )
           WHERE NOT {csv_value_fits}
       )) AS rejected_reason
FROM {csv_records} JOIN declared USING (dataset)
WHERE NOT is_header
