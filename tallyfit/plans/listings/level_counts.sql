-- Frequency, mean price and ranks of every level of the categories.
SELECT column_name, level_name, count(*) AS n, avg(price) FILTER (isfinite(price)) AS mean_price,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level_name) AS count_place,
       row_number() OVER (PARTITION BY column_name ORDER BY level_name) AS name_place
FROM (SELECT DISTINCT * FROM listings)
     UNPIVOT (level_name FOR column_name IN (
         property_type, room_type, bed_type, cancellation_policy, city, neighbourhood, zipcode))
GROUP BY column_name, level_name
