-- Readings more than three population deviations from their measure's mean.
SELECT sample_id, measure_name, x AS measure_value,
       (x - avg(x) OVER own) / stddev_pop(x) OVER own AS z_score
FROM @readings
WINDOW own AS (PARTITION BY measure_name)
QUALIFY abs(z_score) > 3 AND min(x) OVER own < max(x) OVER own
