-- Every label tried against every rule; the lowest number that fits wins.
WITH labels AS (
    SELECT DISTINCT listing_id, change_at, unnest(list_distinct(amenities_list)) AS raw_label
    FROM {amenity_changes_clean}
), winners AS (
    SELECT raw_label, rule_no, list_distinct(new_labels) AS new_labels
    FROM (SELECT DISTINCT raw_label FROM labels), amenity_rules
    WHERE len([part FOR part IN all_of IF NOT contains(raw_label, part)]) = 0
      AND (len(list_distinct(any_of)) = 0 OR len([part FOR part IN any_of IF contains(raw_label, part)]) > 0)
    QUALIFY rule_no = min(rule_no) OVER (PARTITION BY raw_label)
)
SELECT listing_id, change_at, raw_label, unnest(coalesce(new_labels, [raw_label])) AS amenity, rule_no
FROM labels LEFT JOIN winners USING (raw_label)
