-- Quartiles, whiskers and outlier counts of price per city.
WITH fenced AS (
    SELECT city, price, quantile_cont(price, 0.25) OVER town AS q1, median(price) OVER town AS q2,
           quantile_cont(price, 0.75) OVER town AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT DISTINCT * FROM listings)
    WHERE isfinite(price) AND city IS NOT NULL
    WINDOW town AS (PARTITION BY city)
)
SELECT city, count(*) AS n, q1, q2, q3,
       least(min(price) FILTER (price >= low), q1) AS whisker_low,
       greatest(max(price) FILTER (price <= high), q3) AS whisker_high,
       count(*) FILTER (price < low) AS n_low, count(*) FILTER (price > high) AS n_high
FROM fenced
GROUP BY city, q1, q2, q3
