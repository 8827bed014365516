-- The line of quality on eight transforms of six measures, ranked by error.
WITH points AS (
    SELECT measure_name, quality,
           unnest(['sqrt', 'inv', 'neg_inv', 'sqr', 'log', 'neg_log', 'exp', 'neg_exp'])
               AS transform_name,
           unnest([sqrt(if(x >= 0, x, NULL)), 1 / nullif(x, 0), -1 / nullif(x, 0), x * x,
                   ln(if(x > 0, x, NULL)), -ln(if(x > 0, x, NULL)), exp(x), exp(-x)]) AS curved
    FROM @readings
    WHERE x IS NOT NULL AND quality IS NOT NULL AND measure_name IN (
        'volatile_acidity', 'citric_acid', 'chlorides', 'total_sulfur_dioxide', 'sulphates',
        'alcohol')
),
lines AS (
    SELECT measure_name, transform_name, count(*) AS n,
           count(t) = count(*) AND min(t) < max(t) AS is_valid,
           if(is_valid, regr_slope(quality, t), NULL) AS slope,
           if(is_valid, regr_intercept(quality, t), NULL) AS intercept,
           if(is_valid, sqrt(greatest(var_pop(quality) - slope * covar_pop(quality, t), 0)), NULL)
               AS rmse
    FROM (SELECT *, if(abs(curved) <= 1e100, curved, NULL) AS t FROM points)
    GROUP BY measure_name, transform_name
)
SELECT *, CAST(if(is_valid, row_number() OVER (
           PARTITION BY measure_name ORDER BY round(rmse, 12) NULLS LAST, transform_name), NULL)
           AS INTEGER) AS place
FROM lines
