-- The listings whose review dates are in the wrong order.
SELECT listing_id, first_review_date, last_review_date, review_count
FROM {listings_clean}
WHERE last_review_date < first_review_date
