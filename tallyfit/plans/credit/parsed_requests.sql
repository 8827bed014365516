-- The lines of the uploaded files, aligned with the training columns.
WITH files AS (
    SELECT DISTINCT file_id,
           regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines,
           string_split(lines[1], ',') AS header
    FROM request_files
),
aligned AS (
    SELECT file_id, line_no, header, [@present(x) FOR x IN string_split(line, ',')] AS given,
           [if(list_contains(header, c[1]), given[list_position(header, c[1])], c[2])
            FOR c IN [['duration'], ['credit_amount'], ['installment_commitment'],
                      ['existing_credits'], ['age'], ['employment', '<1'], ['checking_status', ''],
                      ['credit_history', ''], ['purpose', ''], ['savings_status', ''],
                      ['personal_status', ''], ['other_parties', ''], ['property_magnitude', ''],
                      ['other_payment_plans', ''], ['housing', ''], ['job', ''],
                      ['own_telephone', ''], ['foreign_worker', '']]] AS fields
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
    WHERE line_no > 1 AND line != ''
),
assessed AS (
    SELECT *, [@decimal(x) FOR x IN [trim(padded, ' ') FOR padded IN fields[1:5]]] AS numbers,
           CASE WHEN NOT list_contains(header, 'age') THEN 'no_age'
                WHEN len(given) != len(header) THEN 'bad_shape'
                WHEN list_count(numbers) < list_count(fields[1:5]) THEN 'bad_number'
                ELSE 'ok' END AS status,
           if(status = 'ok', numbers, NULL) AS n, if(status = 'ok', fields, NULL) AS f
    FROM aligned
)
SELECT file_id, CAST(line_no AS INTEGER) AS line_no, status, n[1] AS duration,
       n[2] AS credit_amount, n[3] AS installment_commitment, n[4] AS existing_credits,
       n[5] AS age, f[6] AS employment, f[7] AS checking_status, f[8] AS credit_history,
       f[9] AS purpose, f[10] AS savings_status, f[11] AS personal_status, f[12] AS other_parties,
       f[13] AS property_magnitude, f[14] AS other_payment_plans, f[15] AS housing, f[16] AS job,
       f[17] AS own_telephone, f[18] AS foreign_worker
FROM assessed
