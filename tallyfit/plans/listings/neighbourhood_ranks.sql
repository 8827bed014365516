-- Neighbourhoods by the mean of their ranks in price, rating and reviews.
WITH means AS (
    SELECT neighbourhood, count(*) AS n_listings, avg(@finite(price)) AS mean_price,
           avg(@finite(review_scores_rating)) AS mean_rating, avg(number_of_reviews) AS mean_reviews
    FROM (SELECT DISTINCT * FROM listings)
    WHERE neighbourhood IS NOT NULL
    GROUP BY 1
),
ranks AS (
    SELECT *,
           if(mean_price IS NULL, NULL, dense_rank() OVER (ORDER BY round(mean_price, 9) DESC)) AS price_rank,
           if(mean_rating IS NULL, NULL, dense_rank() OVER (ORDER BY round(mean_rating, 9) DESC)) AS rating_rank,
           if(mean_reviews IS NULL, NULL, dense_rank() OVER (ORDER BY round(mean_reviews, 9) DESC)) AS reviews_rank
    FROM means
)
SELECT *, list_avg([price_rank, rating_rank, reviews_rank]) AS mean_rank,
       row_number() OVER (ORDER BY mean_rank NULLS LAST, neighbourhood) AS place
FROM ranks
