WITH sales AS MATERIALIZED (
    SELECT row_number() OVER () AS sale, CAST(sqft AS DOUBLE) AS sqft, CAST(garage_sqft AS DOUBLE) AS garage_sqft,
           abs(logerror) AS error_size
    FROM {{clean_properties}}
    WHERE garage_sqft IS NOT NULL
), to_bin AS (
    SELECT *, 50 AS bins FROM sales UNPIVOT (x FOR axis IN (sqft, garage_sqft, error_size))
), cells AS MATERIALIZED (
    SELECT sale, axis, bin, first_edge + bin * (last_edge - first_edge) / bins AS low,
           first_edge + (bin + 1) * (last_edge - first_edge) / bins AS high
    FROM {{binned}}
)
SELECT x.axis AS feature, x.bin AS feature_bin, x.low AS feature_low, x.high AS feature_high,
       y.bin AS error_bin, y.low AS error_low, y.high AS error_high, count(*) AS n
FROM cells x JOIN cells y USING (sale)
WHERE x.axis <> 'error_size' AND y.axis = 'error_size'
GROUP BY ALL
