-- Labelled applications with categories filled by mode and numbers by their five nearest rows.
WITH labelled AS (SELECT * FROM credit_applications WHERE risk_class IN (0, 1)),
points AS (
    SELECT application_id AS id,
           [@finite(duration), @finite(credit_amount), @finite(installment_commitment),
            @finite(existing_credits), @finite(age),
            list_position(['<1', 'unemployed', '1<=X<4', '4<=X<7', '>=7'], employment) - 1] AS p
    FROM labelled
),
cells AS (SELECT id, p, i, p[i] AS x FROM (SELECT *, unnest(range(1, 7)) AS i FROM points)),
nearest AS (
    SELECT gap.id, i, donor.x,
           list_avg([pow(gap.p[j] - donor.p[j], 2) FOR j IN range(1, 7)]) AS distance
    FROM cells gap JOIN cells donor USING (i)
    WHERE gap.x IS NULL AND donor.x IS NOT NULL AND distance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gap.id, i ORDER BY distance, donor.id) <= 5
),
filled AS (
    SELECT id AS application_id, list(coalesce(x, near, overall, 0) ORDER BY i) AS p
    FROM (SELECT *, avg(x) OVER (PARTITION BY i) AS overall FROM cells)
    LEFT JOIN (SELECT id, i, avg(x) AS near FROM nearest GROUP BY ALL) USING (id, i)
    GROUP BY id
),
texts AS (
    SELECT application_id, name, level
    FROM labelled UNPIVOT INCLUDE NULLS (level FOR name IN (
        checking_status, credit_history, purpose, savings_status, personal_status, other_parties,
        property_magnitude, other_payment_plans, housing, job, own_telephone, foreign_worker))
),
modes AS (
    SELECT name, first(level ORDER BY n DESC, level) AS usual
    FROM (SELECT name, level, count(level) AS n FROM texts GROUP BY ALL)
    GROUP BY name
),
levels AS (
    SELECT application_id, map_from_entries(list((name, coalesce(level, usual)))) AS m
    FROM texts JOIN modes USING (name)
    GROUP BY application_id
)
SELECT application_id, risk_class, p[1] AS duration, p[2] AS credit_amount,
       p[3] AS installment_commitment, p[4] AS existing_credits, p[5] AS age, p[6] AS employment,
       CASE WHEN p[5] < 18 THEN NULL WHEN p[5] <= 25 THEN '18-25' WHEN p[5] <= 35 THEN '25-35'
            WHEN p[5] <= 50 THEN '35-50' WHEN p[5] <= 65 THEN '50-65' WHEN p[5] <= 100 THEN '65+'
       END AS age_bin,
       m['checking_status'] AS checking_status, m['credit_history'] AS credit_history,
       m['purpose'] AS purpose, m['savings_status'] AS savings_status,
       m['personal_status'] AS personal_status, m['other_parties'] AS other_parties,
       m['property_magnitude'] AS property_magnitude,
       m['other_payment_plans'] AS other_payment_plans, m['housing'] AS housing, m['job'] AS job,
       m['own_telephone'] AS own_telephone, m['foreign_worker'] AS foreign_worker
FROM labelled JOIN filled USING (application_id) JOIN levels USING (application_id)
