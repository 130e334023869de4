WITH to_fence AS (FROM home_values UNPIVOT (x FOR series IN (COLUMNS(* EXCLUDE (parcelid, fips)))))
SELECT series AS name, coalesce(n, 0) AS n, q1, median, q3, whisker_low, whisker_high,
       coalesce(n_outliers, 0) AS n_outliers
FROM (SELECT column_name AS series FROM (DESCRIBE home_values) WHERE column_type = 'DOUBLE')
LEFT JOIN {{boxes}} USING (series)
