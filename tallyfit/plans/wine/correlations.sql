-- Covariance and correlation of every pair of columns over pairwise-complete samples.
WITH cells AS (
    SELECT sample_id, measure_name AS name, x FROM @readings
    UNION ALL
    SELECT sample_id, 'quality', quality FROM wine_samples
),
points AS (
    SELECT a.name AS column_a, b.name AS column_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM cells a JOIN cells b USING (sample_id)
)
SELECT column_a, column_b, count(x) AS n, covar_samp(x, y) AS covariance,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM points
GROUP BY column_a, column_b
