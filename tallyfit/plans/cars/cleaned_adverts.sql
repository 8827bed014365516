-- Adverts with parsed numbers, filled gaps, first-seen codes and merged old years.
WITH adverts AS (
    SELECT *, min(advert_id) OVER (PARTITION BY transmission) AS transmission_seen,
           min(advert_id) OVER (PARTITION BY fuel_type) AS fuel_seen,
           coalesce(@finite(model_year), trunc(avg(@finite(model_year)) OVER ()), 0) AS built,
           replace(mileage, ',', '') AS digits,
           trim(regexp_replace(price, '[£,-]', '', 'g'), ' ') AS amount
    FROM (SELECT DISTINCT * FROM car_adverts)
)
SELECT advert_id, @decimal(amount) AS price,
       if(regexp_full_match(digits, '[0-9]{1,18}'), TRY_CAST(digits AS BIGINT), 0) AS mileage,
       built AS model_year, coalesce(@finite(engine_size), 0) AS engine_size,
       CAST(dense_rank() OVER (ORDER BY transmission_seen) - 1 AS INTEGER) AS transmission_code,
       CAST(dense_rank() OVER (ORDER BY fuel_seen) - 1 AS INTEGER) AS fuel_code,
       if(built > 2013, printf('%.0f', trunc(built)), '2013_before') AS year_level
FROM adverts
