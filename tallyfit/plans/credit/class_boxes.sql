-- Quartiles, whiskers and outlier counts of each applicant number per class.
WITH fenced AS (
    SELECT column_name, risk_class, x, quantile_cont(x, 0.25) OVER box AS q1,
           median(x) OVER box AS q2, quantile_cont(x, 0.75) OVER box AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM credit_applications UNPIVOT (x FOR column_name IN (
        duration, credit_amount, installment_commitment, existing_credits, age))
    WHERE isfinite(x) AND risk_class IN (0, 1)
    WINDOW box AS (PARTITION BY column_name, risk_class)
)
SELECT column_name, risk_class, count(*) AS n, q1, q2, q3,
       least(min(x) FILTER (x >= low), q1) AS whisker_low,
       greatest(max(x) FILTER (x <= high), q3) AS whisker_high,
       count(*) FILTER (x < low) AS n_low, count(*) FILTER (x > high) AS n_high
FROM fenced
GROUP BY column_name, risk_class, q1, q2, q3
