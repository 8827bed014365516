-- Valid records with was-missing indicators, filled values and age bins.
WITH births AS MATERIALIZED (SELECT * FROM @parsed_births WHERE status = 'ok')
SELECT line_id, if(dad_age IS NULL, 1, 0) AS m_dad_age,
       coalesce(dad_age, (SELECT dad_age FROM births GROUP BY dad_age
                          ORDER BY count(dad_age) DESC, dad_age LIMIT 1)) AS imp_dad_age,
       if(mom_educ IS NULL, 1, 0) AS m_mom_educ,
       coalesce(mom_educ, avg(mom_educ) OVER ()) AS imp_mom_educ,
       if(prenatal_start IS NULL, 1, 0) AS m_prenatal_start,
       coalesce(prenatal_start, median(prenatal_start) OVER ()) AS imp_prenatal_start,
       CASE WHEN dad_age <= 17 THEN NULL WHEN dad_age <= 27 THEN '(17,27]'
            WHEN dad_age <= 37 THEN '(27,37]' WHEN dad_age <= 48 THEN '(37,48]' END AS dad_age_bin,
       CASE WHEN mom_age <= 13 THEN NULL WHEN mom_age <= 23 THEN '(13,23]'
            WHEN mom_age <= 33 THEN '(23,33]' WHEN mom_age <= 42 THEN '(33,42]' END AS mom_age_bin,
       if(sex = 'F', 1, 0) AS is_female, if(preemie, 1, 0) AS is_preemie
FROM births
