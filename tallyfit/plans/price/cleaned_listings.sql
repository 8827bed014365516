-- Priced listings with their group, host tenure, parsed rate, flags and local median price.
WITH priced AS (
    SELECT DISTINCT *, trim(replace(host_response_rate, '%', ''), ' ') AS rate,
           epoch(CASE
               WHEN regexp_matches(host_since, '^0000|/0000') THEN NULL
               WHEN regexp_full_match(host_since, '\d{4}-\d\d-\d\d')
                   THEN try_strptime(host_since, '%Y-%m-%d')
               WHEN regexp_full_match(host_since, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                   THEN try_strptime(host_since, '%Y-%m-%d %H:%M:%S')
               WHEN regexp_full_match(host_since, '\d\d?/\d\d?/\d{4}')
                   THEN try_strptime(host_since, '%m/%d/%Y')
           END) AS joined
    FROM listings
    WHERE isfinite(price)
)
SELECT listing_id, price, property_group,
       floor((max(joined) OVER () - joined) / 86400) / 365 AS host_years,
       CASE WHEN host_years <= 2 THEN 'new' WHEN host_years <= 5 THEN 'mid'
            WHEN host_years <= 7 THEN 'experienced' WHEN host_years <= 50 THEN 'veteran'
       END AS host_exp,
       coalesce(@decimal(rate), 0) AS host_response_rate,
       if(host_has_profile_pic = 't', 1, 0) AS host_has_profile_pic,
       if(host_identity_verified = 't', 1, 0) AS host_identity_verified,
       if(instant_bookable = 't', 1, 0) AS instant_bookable,
       if(cleaning_fee, 1, 0) AS cleaning_fee,
       if(neighbourhood IS NULL, NULL, median(price) OVER (PARTITION BY neighbourhood))
           AS neighbourhood_median_price
FROM priced LEFT JOIN property_groups USING (property_type)
