-- Every reading under standard, min-max and robust scaling.
WITH statistics AS (
    SELECT measure_name, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS low, max(x) AS high,
           quantile_cont(x, [0.25, 0.5, 0.75]) AS q
    FROM @readings GROUP BY measure_name
)
SELECT sample_id, measure_name, (x - mean) / if(low = high, 1, deviation) AS standard_value,
       (x - low) / if(low = high, 1, high - low) AS minmax_value,
       (x - q[2]) / if(q[1] = q[3], 1, q[3] - q[1]) AS robust_value
FROM @readings JOIN statistics USING (measure_name)
