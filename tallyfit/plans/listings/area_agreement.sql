-- Normalised mutual information and adjusted Rand index of neighbourhood and zip code.
WITH sized AS (
    SELECT neighbourhood, zipcode, count(*) OVER () AS total,
           count(*) OVER (PARTITION BY neighbourhood) AS a,
           count(*) OVER (PARTITION BY zipcode) AS b,
           count(*) OVER (PARTITION BY neighbourhood, zipcode) AS ab
    FROM (SELECT DISTINCT * FROM listings)
    WHERE neighbourhood IS NOT NULL AND zipcode IS NOT NULL
),
sums AS (
    SELECT count(*) AS n, count(DISTINCT neighbourhood) AS n_neighbourhoods,
           count(DISTINCT zipcode) AS n_zipcodes, avg(ln(ab / a * total / b)) AS information,
           avg(ln(total / a) + ln(total / b)) / 2 AS entropy, sum(a - 1) / 2 AS pairs_a,
           sum(b - 1) / 2 AS pairs_b, sum(ab - 1) / 2 AS pairs_ab,
           pairs_a * pairs_b / greatest(n * (n - 1) / 2, 1) AS by_chance,
           (pairs_a + pairs_b) / 2 - by_chance AS room
    FROM sized
)
SELECT n, n_neighbourhoods, n_zipcodes, if(entropy = 0, 1, information / entropy) AS nmi,
       if(room = 0, 1, (pairs_ab - by_chance) / room) AS ari
FROM sums
