-- Fifty equal bins of price and the main measures.
WITH cells AS (
    SELECT column_name, v
    FROM (
        SELECT CAST(COLUMNS(*) AS DOUBLE) FROM (
            SELECT DISTINCT ON (listing_id) price, accommodates, bathrooms, bedrooms, beds,
                   number_of_reviews, review_scores_rating
            FROM listings)
    ) UNPIVOT (v FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(v)
),
extents AS (
    SELECT column_name, count(*) AS n_values, min(v) - if(min(v) = max(v), 0.5, 0) AS low,
           max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM cells GROUP BY column_name
),
counts AS (
    SELECT column_name, least(floor(50 * (v - low) / (high - low)), 49) AS bin, count(*) AS in_bin
    FROM cells JOIN extents USING (column_name) GROUP BY ALL
)
SELECT column_name, CAST(bin AS INTEGER) AS bin_no, low + bin * width AS bin_low,
       low + (bin + 1) * width AS bin_high, coalesce(in_bin, 0) AS n,
       coalesce(in_bin, 0) / n_values / width AS density
FROM (SELECT *, (high - low) / 50 AS width, unnest(range(50)) AS bin FROM extents)
LEFT JOIN counts USING (column_name, bin)
