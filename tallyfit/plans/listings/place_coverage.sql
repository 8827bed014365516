-- The places of the listings and of the feed, and where each occurs.
SELECT city, neighbourhood, known IS NOT NULL AS in_listings, sent IS NOT NULL AS in_feed
FROM (SELECT DISTINCT city, neighbourhood, 1 AS known FROM listings)
FULL JOIN (SELECT DISTINCT city, neighbourhood, 1 AS sent FROM listing_feed)
     USING (city, neighbourhood)
WHERE city IS NOT NULL AND neighbourhood IS NOT NULL
