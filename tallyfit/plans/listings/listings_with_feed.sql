-- All rows of the listings and the feed, matched by column name.
SELECT source_table, listing_id, feed_id, updated_at, price, city, neighbourhood, ev_charger,
       elevator
FROM (
    SELECT 'listings' AS source_table, * FROM listings
    UNION ALL BY NAME
    SELECT 'listing_feed' AS source_table, * FROM listing_feed
)
