-- Samples per cell of a ten by ten grid, for every pair of measures.
WITH binned AS (
    SELECT sample_id, measure_name,
           CAST(least(coalesce(floor(10 * (x - min(x) OVER own)
                / nullif(max(x) OVER own - min(x) OVER own, 0)), 0), 9) AS INTEGER) AS bin
    FROM @readings
    WHERE x IS NOT NULL
    WINDOW own AS (PARTITION BY measure_name)
)
SELECT a.measure_name AS column_a, b.measure_name AS column_b, a.bin AS bin_a, b.bin AS bin_b,
       count(*) AS n
FROM binned a JOIN binned b ON a.sample_id = b.sample_id AND a.measure_name < b.measure_name
GROUP BY ALL
