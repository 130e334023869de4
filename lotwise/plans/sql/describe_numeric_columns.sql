WITH to_describe AS {{roll}}
SELECT * REPLACE (coalesce(n, 0) AS n)
FROM (SELECT column_name AS name FROM (DESCRIBE properties_2017) WHERE column_type = 'DOUBLE')
LEFT JOIN {{column_statistics}} USING (name)
