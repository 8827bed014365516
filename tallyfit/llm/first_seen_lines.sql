WITH texts AS (
    SELECT doc_id, text, IF(text != '', string_split(text, chr(10)), []) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM texts
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered
), windows AS (
    SELECT doc_id, number, lead(number, 2) OVER down AS last_number,
        [content, lead(content) OVER down, lead(content, 2) OVER down] AS contents
    FROM trimmed WHERE content != ''
    WINDOW down AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, number) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY number) AS rest FROM numbered
    ANTI JOIN (SELECT doc_id, unnest(range(number, last_number + 1)) AS number FROM later) USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, len(lines) AS n_lines, len(lines) - coalesce(n_kept, 0) AS n_removed,
    IF(text IS NULL, NULL, coalesce(rest, '')) AS text
FROM texts LEFT JOIN kept USING (doc_id)
