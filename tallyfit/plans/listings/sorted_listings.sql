-- All listings numbered from the largest and cheapest.
SELECT listing_id,
       row_number() OVER (ORDER BY accommodates DESC NULLS LAST, price NULLS LAST, listing_id)
           AS place,
       accommodates, price, property_type, neighbourhood
FROM (SELECT DISTINCT * REPLACE (if(isnan(price), NULL, price) AS price) FROM listings)
