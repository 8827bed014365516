-- Missing values of every column, and the levels of the text columns.
WITH kinds AS (
    SELECT column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'text' WHEN 'BOOLEAN' THEN 'boolean'
                ELSE 'number' END AS column_kind
    FROM (DESCRIBE listings)
),
cells AS (
    SELECT column_name, column_kind,
           CASE WHEN column_kind != 'number' OR NOT isnan(TRY_CAST(v AS DOUBLE)) THEN v END AS v
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM listings)
         UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    JOIN kinds USING (column_name)
),
levels AS (
    SELECT column_name, count(*) AS n_levels, first(v ORDER BY n DESC, v) AS top_value,
           max(n) AS top_count
    FROM (SELECT column_name, v, count(*) AS n FROM cells
          WHERE column_kind = 'text' AND v IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT column_name, column_kind, n_missing, n_present,
       CAST(row_number() OVER (ORDER BY n_missing DESC, column_name) AS INTEGER) AS place,
       CASE column_kind WHEN 'text' THEN coalesce(n_levels, 0) END AS n_distinct,
       top_value, top_count
FROM (SELECT column_name, column_kind, count(*) - count(v) AS n_missing, count(v) AS n_present
      FROM cells GROUP BY ALL)
LEFT JOIN levels USING (column_name)
