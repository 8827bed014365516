-- Chi-square of every min-max scaled number and every level against the response.
WITH calls AS MATERIALIZED (
    SELECT * FROM @parsed_calls
    WHERE age + duration + campaign + pdays + previous_calls + emp_var_rate + cons_price_idx
          + cons_conf_idx + euribor3m + nr_employed IS NOT NULL
),
cells AS (
    SELECT feature, subscribed,
           (x - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0) AS scaled
    FROM calls UNPIVOT (x FOR feature IN (
        age, duration, campaign, pdays, previous_calls, emp_var_rate, cons_price_idx,
        cons_conf_idx, euribor3m, nr_employed))
    WINDOW own AS (PARTITION BY feature)
    UNION ALL
    SELECT name || '_' || level, subscribed, 1
    FROM calls UNPIVOT (level FOR name IN (
        job, marital, education, in_default, housing, loan, contact, contact_month, day_of_week,
        poutcome))
),
scores AS (
    SELECT feature, sum(scaled) AS total, sum(scaled * subscribed) AS observed,
           (SELECT avg(subscribed) FROM calls) AS share
    FROM cells GROUP BY feature
)
SELECT feature,
       coalesce(pow(observed - share * total, 2) / nullif(total * share * (1 - share), 0), 0)
           AS chi2,
       CAST(row_number() OVER (ORDER BY round(chi2, 9) DESC, feature) AS INTEGER) AS place,
       place <= 15 AS selected, chi2 >= 3.8 AS significant
FROM scores
