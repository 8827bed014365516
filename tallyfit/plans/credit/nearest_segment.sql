-- The nearest of three segment centres by Manhattan distance.
SELECT application_id,
       CASE WHEN d[1] <= list_min(d) + 1e-9 THEN 0 WHEN d[2] <= list_min(d) + 1e-9 THEN 1
            WHEN d[3] IS NOT NULL THEN 2 END AS cluster_no,
       d[cluster_no + 1] AS distance
FROM (
    SELECT application_id,
           [abs(@finite(age) - c[1]) + abs(@finite(duration) - c[2])
            FOR c IN [[55.1, 46.1], [43.2, 16.7], [29.6, 66.8]]] AS d
    FROM credit_applications
)
