-- The size of each stored table, and the run that writes it when the first stops after two.
SELECT model, if(model IN ('amenity_history', 'calendar_daily'), 1, 2) AS written_in_run, row_count, listing_count
FROM {run_all_models}
WHERE stored_as = 'table'
