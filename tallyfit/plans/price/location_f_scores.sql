-- Every filled number and every level of the location model against price, each on its own.
WITH priced AS (
    SELECT DISTINCT * FROM listings WHERE isfinite(price)
), number_cells AS (
    SELECT price,
           unnest(['accommodates', 'bathrooms', 'bedrooms', 'beds', 'number_of_reviews',
                   'review_scores_rating']) AS column_name,
           unnest([@finite(accommodates), @finite(bathrooms), @finite(bedrooms), @finite(beds),
                   @finite(number_of_reviews), @finite(review_scores_rating)]) AS x
    FROM priced
), medians AS (
    SELECT column_name, coalesce(median(x), 0) AS fill FROM number_cells GROUP BY ALL
), level_cells AS (
    SELECT price,
           unnest(['neighbourhood', 'city', 'room_type', 'property_type']) AS column_name,
           unnest([neighbourhood, city, room_type, property_type]) AS x
    FROM priced
), modes AS (
    SELECT column_name, first(x ORDER BY n DESC, x) AS fill
    FROM (SELECT column_name, x, count(*) AS n FROM level_cells WHERE x IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), levels AS (
    SELECT column_name, coalesce(x, fill) AS level_name, count(*) AS n, favg(price) AS own_mean
    FROM level_cells JOIN modes USING (column_name)
    GROUP BY ALL
), whole AS (
    SELECT count(*) AS total, favg(price) AS mean, stddev_pop(price) AS deviation FROM priced
), correlated AS (
    SELECT column_name, NULL::VARCHAR AS level_name, count(*) AS n,
           corr(price, coalesce(x, fill)) AS r
    FROM number_cells JOIN medians USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT column_name, level_name, n, (own_mean - mean) / deviation * sqrt(n / (total - n))
    FROM levels, whole
), scored AS (
    SELECT column_name, level_name, n, @finite(r) AS correlation,
           CASE WHEN total > 2 AND r * r < 1 - 1e-14 THEN (total - 2) * r * r / (1 - r * r) END
               AS f_score
    FROM correlated, whole
), compared AS (
    SELECT *, lag(f_score) OVER (ORDER BY f_score DESC NULLS LAST) AS higher FROM scored
)
SELECT * EXCLUDE (higher),
       CASE WHEN f_score IS NOT NULL THEN
           1 + count(*) FILTER (higher - f_score > 1e-9 * higher)
               OVER (ORDER BY f_score DESC NULLS LAST)
       END AS f_rank
FROM compared
