-- The amenity states of the merged history, with the number of labels that each lacks or doesn't know.
WITH states AS MATERIALIZED {amenity_states amenity_history=amenity_history_merge},
vocabulary AS (SELECT count(DISTINCT label)::INTEGER AS width FROM (SELECT unnest(labels) AS label FROM states))
SELECT listing_id, valid_from, valid_to, labels AS true_labels,
       if(len(labels) = 0, 0, width - len(labels))::INTEGER AS false_flags,
       if(len(labels) = 0, width, 0) AS null_flags
FROM states, vocabulary
