-- The lines of the campaign files, decoded from Latin-1 and typed.
WITH decoded AS (
    SELECT line_id,
           string_split(array_to_string(
               [chr(CAST('0x' || byte AS INTEGER))
                FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''), '"') AS pieces
    FROM campaign_lines
    WHERE line_no != 1 AND octet_length(raw_line) > 0
),
-- Odd pieces lie outside quotes. Their semicolons become a character that Latin-1 lacks.
split AS (
    SELECT line_id, pieces,
           [@present(x) FOR x IN string_split(array_to_string(
               [if(i % 2 = 1, replace(pieces[i], ';', chr(256)), pieces[i])
                FOR i IN range(1, len(pieces) + 1)], ''), chr(256))] AS fields
    FROM decoded
),
assessed AS (
    SELECT line_id, list_select(fields, [1, 11, 12, 13, 14, 16, 17, 18, 19, 20]) AS numeric_fields,
           [@decimal(x) FOR x IN numeric_fields] AS numbers,
           CASE WHEN len(pieces) % 2 = 0 OR len(fields) != 21 THEN 'bad_shape'
                WHEN list_count(numbers) < list_count(numeric_fields) THEN 'bad_number'
                ELSE 'ok' END AS status,
           if(status = 'ok', numbers, NULL) AS n, if(status = 'ok', fields, NULL) AS f
    FROM split
)
SELECT line_id, status, n[1] AS age, f[2] AS job, f[3] AS marital, f[4] AS education,
       f[5] AS in_default, f[6] AS housing, f[7] AS loan, f[8] AS contact, f[9] AS contact_month,
       f[10] AS day_of_week, n[2] AS duration, n[3] AS campaign, n[4] AS pdays,
       n[5] AS previous_calls, f[15] AS poutcome, n[6] AS emp_var_rate, n[7] AS cons_price_idx,
       n[8] AS cons_conf_idx, n[9] AS euribor3m, n[10] AS nr_employed,
       if(status = 'ok', if(f[21] = 'yes', 1, 0), NULL) AS subscribed
FROM assessed
