WITH to_average AS (SELECT county_name AS series, logerror FROM {{acquired}} JOIN {{finite_roll}} USING (parcelid))
SELECT * RENAME (series AS county_name) FROM {{mean_errors}}
