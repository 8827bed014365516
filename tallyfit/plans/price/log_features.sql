-- Logarithms, caps, ratios and rating terms of the cleaned listings.
WITH inputs AS (
    SELECT listing_id, c.price, host_years, @finite(accommodates) AS accommodates,
           @finite(bathrooms) AS bathrooms, @finite(bedrooms) AS bedrooms, @finite(beds) AS beds,
           coalesce(@finite(number_of_reviews), 0) AS reviews,
           coalesce(@finite(review_scores_rating), 0) AS rating
    FROM @cleaned_listings c JOIN (SELECT DISTINCT * FROM listings) USING (listing_id)
)
SELECT listing_id, @log1p(price) AS log_price, accommodates, bathrooms, bedrooms, beds, host_years,
       @log1p(accommodates) AS log_accommodates, @log1p(bathrooms) AS log_bathrooms,
       @log1p(bedrooms) AS log_bedrooms, @log1p(beds) AS log_beds, @log1p(reviews) AS log_reviews,
       @log1p(host_years) AS log_host_years,
       if(bedrooms > 5, 5, bedrooms) AS bedrooms_capped,
       if(bathrooms > 4, 4, bathrooms) AS bathrooms_capped,
       beds / nullif(accommodates + 1, 0) AS beds_per_guest,
       bathrooms / nullif(beds + 1, 0) AS bathrooms_per_bed,
       rating - 90 AS rating_centered, rating * log_reviews AS rating_strength,
       if(rating >= 95, 1, 0) AS is_highly_rated,
       CASE WHEN host_years <= 1 THEN 'new' WHEN host_years <= 3 THEN 'early'
            WHEN host_years <= 6 THEN 'mid' WHEN host_years <= 10 THEN 'experienced'
            WHEN host_years > 10 THEN 'veteran' END AS host_stage
FROM inputs
