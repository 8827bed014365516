-- The five nearest applications of each valid request, by comparing it with all of them.
WITH pairs AS (
    SELECT file_id, line_no, application_id,
           [pow(r.duration - @finite(a.duration), 2),
            pow(r.credit_amount - @finite(a.credit_amount), 2),
            pow(r.installment_commitment - @finite(a.installment_commitment), 2),
            pow(r.existing_credits - @finite(a.existing_credits), 2),
            pow(r.age - @finite(a.age), 2)] AS squares
    FROM @parsed_requests r, credit_applications a
    WHERE status = 'ok'
)
SELECT file_id, line_no,
       CAST(row_number() OVER (PARTITION BY file_id, line_no
                               ORDER BY list_avg(squares), application_id) AS INTEGER) AS place,
       application_id, sqrt(5 * list_avg(squares)) AS distance,
       CAST(list_count(squares) AS INTEGER) AS n_shared
FROM pairs
WHERE list_count(squares) > 0
QUALIFY place <= 5
