-- The published formula applied to the cleaned adverts.
SELECT advert_id, price,
       CAST(21710 - 1161.9829 * transmission_code - 1662.8866 * fuel_code
            + CASE year_level WHEN '2013_before' THEN -10370 WHEN '2014' THEN -3834.0026
                   WHEN '2015' THEN -2768.249 WHEN '2017' THEN 3200.5298 WHEN '2018' THEN 5645.5256
                   WHEN '2019' THEN 10810 WHEN '2020' THEN 18510 ELSE 0 END AS DOUBLE)
           AS predicted_price,
       price - predicted_price AS residual
FROM @cleaned_adverts
