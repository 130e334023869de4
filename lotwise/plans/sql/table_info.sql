WITH layouts AS (
    SELECT 'properties_2017' AS table_name, row_number() OVER () AS place, * FROM (DESCRIBE properties_2017)
    UNION ALL SELECT 'predictions_2017', row_number() OVER (), * FROM (DESCRIBE predictions_2017)
    UNION ALL SELECT 'home_values', row_number() OVER (), * FROM (DESCRIBE home_values)
    UNION ALL SELECT 'mall_customers', row_number() OVER (), * FROM (DESCRIBE mall_customers)
), all_rows AS (
    SELECT 'properties_2017' AS table_name, * FROM properties_2017
    UNION ALL BY NAME SELECT 'predictions_2017' AS table_name, * FROM predictions_2017
    UNION ALL BY NAME SELECT 'home_values' AS table_name, * FROM home_values
    UNION ALL BY NAME SELECT 'mall_customers' AS table_name, * FROM mall_customers
), cells AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM all_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
)
SELECT table_name, column_name AS name, CAST(place - 1 AS INT) AS position,
       replace(lower(column_type), 'varchar', 'string') AS data_type,
       count(value) FILTER (column_type <> 'DOUBLE' OR value NOT IN ('nan', '-nan')) AS n_filled,
       count(cells.table_name) AS n_rows,
       CAST(count(*) OVER (PARTITION BY table_name) AS INT) AS n_columns
FROM layouts LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, place, column_type
