-- A value that sorts lists element by element with null elements first.
[coalesce('1' || element, '0') FOR element IN amenities_list]
