-- The 50 price features of the cleaned listings, after filling gaps by median and mode.
WITH inputs AS (
    SELECT listing_id, c.price, @finite(accommodates) AS x_guests, @finite(bathrooms) AS x_baths,
           @finite(bedrooms) AS x_rooms, @finite(beds) AS x_beds,
           @finite(number_of_reviews) AS x_reviews, @finite(review_scores_rating) AS x_rating,
           neighbourhood_median_price AS x_local, @finite(c.cleaning_fee) AS x_fee,
           @finite(c.host_identity_verified) AS x_verified, c.host_response_rate AS x_rate,
           property_group, room_type, bed_type, cancellation_policy, city
    FROM @cleaned_listings c JOIN (SELECT DISTINCT * FROM listings) USING (listing_id)
),
modes AS (
    SELECT name, first(level ORDER BY n DESC, level) AS level
    FROM (
        SELECT name, level, count(*) AS n
        FROM inputs UNPIVOT (level FOR name IN (
            property_group, room_type, bed_type, cancellation_policy, city))
        GROUP BY ALL
    )
    GROUP BY name
),
filled AS (
    SELECT listing_id, price,
           coalesce(COLUMNS('^x_.*'), median(COLUMNS('^x_.*')) OVER (), 0) AS '\0',
           coalesce(property_group,
                    (SELECT level FROM modes WHERE name = 'property_group')) AS kind,
           coalesce(room_type, (SELECT level FROM modes WHERE name = 'room_type')) AS room,
           coalesce(bed_type, (SELECT level FROM modes WHERE name = 'bed_type')) AS bed,
           coalesce(cancellation_policy,
                    (SELECT level FROM modes WHERE name = 'cancellation_policy')) AS terms,
           coalesce(city, (SELECT level FROM modes WHERE name = 'city')) AS town
    FROM inputs
)
SELECT listing_id, price, x_guests AS accommodates, x_baths AS bathrooms, x_rooms AS bedrooms,
       x_beds AS beds, x_reviews AS number_of_reviews, x_rating AS review_scores_rating,
       x_local AS neighbourhood_median_price, x_fee AS cleaning_fee,
       x_verified AS host_identity_verified, x_rate AS host_response_rate,
       if(kind = 'House', 1e0, 0) AS group_house, if(kind = 'Other', 1e0, 0) AS group_other,
       if(room = 'Private room', 1e0, 0) AS private_room,
       if(room = 'Shared room', 1e0, 0) AS shared_room,
       if(bed = 'Real Bed', 1e0, 0) AS real_bed,
       if(terms = 'moderate', 1e0, 0) AS policy_moderate,
       if(terms = 'strict', 1e0, 0) AS policy_strict,
       if(terms = 'super_strict_60', 1e0, 0) AS policy_super_strict_60,
       if(town = 'Chicago', 1e0, 0) AS city_chicago, if(town = 'LA', 1e0, 0) AS city_la,
       if(town = 'NYC', 1e0, 0) AS city_nyc, if(town = 'SF', 1e0, 0) AS city_sf,
       x_guests * x_guests AS accommodates_squared, x_rooms * x_rooms AS bedrooms_squared,
       x_baths * x_baths AS bathrooms_squared, x_beds * x_beds AS beds_squared,
       x_guests * x_rooms AS accommodates_x_bedrooms,
       x_guests * x_baths AS accommodates_x_bathrooms,
       x_rooms * x_baths AS bedrooms_x_bathrooms, x_guests * x_beds AS accommodates_x_beds,
       city_chicago * x_local AS city_chicago_x_neighbourhood_median_price,
       city_la * x_local AS city_la_x_neighbourhood_median_price,
       city_nyc * x_local AS city_nyc_x_neighbourhood_median_price,
       city_sf * x_local AS city_sf_x_neighbourhood_median_price,
       city_chicago * x_guests AS city_chicago_x_accommodates,
       city_la * x_guests AS city_la_x_accommodates,
       city_nyc * x_guests AS city_nyc_x_accommodates,
       city_sf * x_guests AS city_sf_x_accommodates,
       private_room * x_rooms AS private_room_x_bedrooms,
       private_room * x_guests AS private_room_x_accommodates,
       shared_room * x_guests AS shared_room_x_accommodates,
       group_house * x_rooms AS group_house_x_bedrooms,
       group_house * x_guests AS group_house_x_accommodates,
       x_reviews * x_rating AS number_of_reviews_x_review_scores_rating,
       x_verified * x_rate AS host_identity_verified_x_host_response_rate,
       if(x_guests = -1, 0, x_reviews / (x_guests + 1)) AS reviews_per_guest,
       if(x_guests = -1, 0, x_fee / (x_guests + 1)) AS cleaning_per_guest,
       if(x_reviews > 0, 1e0, 0) AS has_reviews,
       (policy_strict + policy_super_strict_60) * x_guests AS strict_guests,
       if(x_rooms >= 3 AND x_baths >= 2, x_local, 0) AS luxury_indicator
FROM filled
