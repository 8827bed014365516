-- Good and bad loans per level of every category.
SELECT column_name, level_name, count(*) FILTER (risk_class = 0) AS n_class_0,
       count(*) FILTER (risk_class = 1) AS n_class_1, avg(risk_class) AS class_1_rate
FROM credit_applications UNPIVOT (level_name FOR column_name IN (
    checking_status, credit_history, purpose, savings_status, employment, personal_status,
    other_parties, property_magnitude, other_payment_plans, housing, job, own_telephone,
    foreign_worker))
WHERE risk_class IN (0, 1)
GROUP BY column_name, level_name
