-- Count, moments, quartiles and mode of the finite values of each numeric column.
WITH cells AS (
    SELECT column_name, CASE WHEN isfinite(v) THEN v END AS v
    FROM (
        SELECT CAST(COLUMNS(*) AS DOUBLE) FROM (
            SELECT price, accommodates, bathrooms, bedrooms, beds, number_of_reviews,
                   review_scores_rating, check_in_24h, air_conditioning, ev_charger, elevator,
                   elevator_in_building, kitchen, stove, tv, wifi
            FROM listings)
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
modes AS (
    SELECT column_name, first(v ORDER BY n DESC, v) AS mode_value
    FROM (SELECT column_name, v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT column_name, count(v) AS n, sum(v) AS total, avg(v) AS mean_value,
       stddev_samp(v) AS std_sample, stddev_pop(v) AS std_population, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
       max(v) AS max_value, any_value(mode_value) AS mode_value
FROM cells LEFT JOIN modes USING (column_name)
GROUP BY column_name
