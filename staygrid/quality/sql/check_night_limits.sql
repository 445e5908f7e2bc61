-- The days whose stay limits cannot be.
FROM {calendar_daily} WHERE list_min([minimum_nights, maximum_nights]) < 0 OR minimum_nights > maximum_nights
