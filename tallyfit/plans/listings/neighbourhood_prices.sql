-- Price statistics per neighbourhood and room type.
SELECT neighbourhood, room_type, count(*) AS n_listings, count(p) AS n_priced, min(p) AS min_price,
       max(p) AS max_price, avg(p) AS mean_price, median(p) AS median_price,
       stddev_samp(p) AS std_price
FROM (SELECT DISTINCT *, CASE WHEN isfinite(price) THEN price END AS p FROM listings)
WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL
GROUP BY neighbourhood, room_type
