-- The least-squares line of price on each raw numeric column.
WITH points AS (
    SELECT feature, if(isfinite(v) AND isfinite(price), v, NULL) AS x,
           if(isfinite(v) AND isfinite(price), price, NULL) AS y
    FROM (
        SELECT CAST(COLUMNS(*) AS DOUBLE) FROM (
            SELECT DISTINCT ON (listing_id) price, accommodates, bathrooms, bedrooms, beds,
                   number_of_reviews, review_scores_rating, check_in_24h, air_conditioning,
                   ev_charger, elevator, elevator_in_building, kitchen, stove, tv, wifi
            FROM listings)
    ) UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE price)))
),
lines AS (
    SELECT feature, count(x) AS n,
           if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
           if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
           if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
    FROM points GROUP BY feature
)
SELECT *, correlation * correlation AS r2,
       CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) AS INTEGER)
           AS place,
       CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature) AS INTEGER)
           AS signed_place
FROM lines
