WITH to_describe AS {{acquired}}
SELECT * EXCLUDE (n) FROM {{acquired_columns}} LEFT JOIN {{column_statistics}} USING (name)
