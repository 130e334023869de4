WITH to_bin AS (
    SELECT county_name, zip, 0 AS axis, 50 AS bins, logerror AS x FROM {{county_sales}} WHERE zip IS NOT NULL
)
SELECT county_name, zip, bin AS error_bin, count(*) AS n FROM {{binned}} GROUP BY ALL
