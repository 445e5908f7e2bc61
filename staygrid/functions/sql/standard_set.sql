-- The distinct standard labels of a list, sorted.
coalesce(list_sort(list_distinct(flatten([{standard_labels} FOR label IN {amenities_list}]))), [])
