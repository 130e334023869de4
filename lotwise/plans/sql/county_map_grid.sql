WITH to_bin AS (
    SELECT parcelid, county_name, axis, 100 AS bins, x
    FROM (FROM {{finite_roll}} WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
    UNPIVOT (x FOR axis IN (longitude, latitude))
)
SELECT x_bin, y_bin, coalesce(county_name, 'unknown') AS county_name, count(*) AS n
FROM (
    SELECT parcelid, county_name, max(bin) FILTER (axis = 'longitude') AS x_bin,
           max(bin) FILTER (axis = 'latitude') AS y_bin
    FROM {{binned}}
    GROUP BY ALL
)
GROUP BY ALL
