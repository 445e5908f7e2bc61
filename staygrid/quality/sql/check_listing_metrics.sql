-- The listings whose figures cannot be.
SELECT listing_id, accommodates_count, bedrooms_count, beds_count, bathroom_count, price, review_count,
       review_scores_rating
FROM {listings_clean}
WHERE accommodates_count < 1
   OR list_min([bedrooms_count, beds_count, bathroom_count, price, review_count, review_scores_rating]) < 0
