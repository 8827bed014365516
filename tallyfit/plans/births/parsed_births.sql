-- The lines of the register files, typed.
WITH split AS (
    SELECT line_id, [@present(x) FOR x IN regexp_extract_all(raw_line, '[^[:space:]]+')] AS fields
    FROM birth_lines
    WHERE line_no != 1
),
assessed AS (
    SELECT line_id, list_select(fields, [1, 2, 3, 4, 5, 6, 7, 9, 10]) AS numeric_fields,
           [@decimal(x) FOR x IN numeric_fields] AS numbers,
           CASE WHEN len(fields) != 11 THEN 'bad_shape'
                WHEN list_count(numbers) < list_count(numeric_fields) THEN 'bad_number'
                ELSE 'ok' END AS status,
           if(status = 'ok', numbers, NULL) AS n, if(status = 'ok', fields, NULL) AS f
    FROM split
    WHERE len(fields) > 0
)
SELECT line_id, status, n[1] AS mom_age, n[2] AS dad_age, n[3] AS mom_educ, n[4] AS mom_marital,
       n[5] AS num_live, n[6] AS birth_month, n[7] AS gestation, f[8] AS sex, n[8] AS weight,
       n[9] AS prenatal_start,
       CASE f[11] WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS preemie
FROM assessed
