-- Every price against two extreme quantiles.
SELECT listing_id, price, lower_bound, upper_bound,
       CASE WHEN price < lower_bound THEN 'low' WHEN price > upper_bound THEN 'high'
            WHEN price > lower_bound AND price < upper_bound THEN 'inside'
            ELSE 'on_bound' END AS verdict,
       least(greatest(price, lower_bound), upper_bound) AS clipped_price
FROM (
    SELECT *, quantile_cont(price, 0.00025) OVER () AS lower_bound,
           quantile_cont(price, 0.99925) OVER () AS upper_bound
    FROM (SELECT DISTINCT listing_id, price FROM listings WHERE isfinite(price))
)
