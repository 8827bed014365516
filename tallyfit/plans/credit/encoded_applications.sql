-- The prepared applications with the names of the indicators that each one sets.
WITH prepared AS MATERIALIZED (SELECT * FROM @prepared_applications),
marks AS (
    SELECT application_id, name, name || '_' || level AS indicator
    FROM prepared UNPIVOT (level FOR name IN (
        age_bin, checking_status, credit_history, purpose, savings_status, personal_status,
        other_parties, property_magnitude, other_payment_plans, housing, job, own_telephone,
        foreign_worker))
    QUALIFY level != if(name = 'age_bin', '18-25', min(level) OVER (PARTITION BY name))
)
SELECT application_id, risk_class, duration, credit_amount, installment_commitment,
       existing_credits, employment, coalesce(names, []) AS indicators,
       CAST(9 + (SELECT count(DISTINCT indicator) FROM marks WHERE name != 'age_bin') AS INTEGER)
           AS n_features
FROM prepared
LEFT JOIN (SELECT application_id, list(indicator ORDER BY indicator) AS names FROM marks GROUP BY 1)
     USING (application_id)
