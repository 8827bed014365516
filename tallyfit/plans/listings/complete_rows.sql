-- The numeric columns in use, for listings without a gap in them.
SELECT *
FROM (
    SELECT DISTINCT listing_id, price, accommodates AS guests, bathrooms, number_of_reviews,
           review_scores_rating AS rating, bedrooms, beds, elevator
    FROM listings
)
WHERE isfinite(CAST(COLUMNS(*) AS DOUBLE))
