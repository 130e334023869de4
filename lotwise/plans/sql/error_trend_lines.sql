WITH lines AS (
    SELECT feature, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
           min(x) < max(x) AS x_varies, min(y) < max(y) AS y_varies
    FROM (SELECT *, abs(logerror) AS y FROM {{clean_properties}}) UNPIVOT (x FOR feature IN (sqft, garage_sqft))
    GROUP BY ALL
)
SELECT feature, coalesce(n, 0) AS n, if(x_varies, slope, NULL) AS slope, if(x_varies, intercept, NULL) AS intercept,
       if(x_varies AND y_varies, r2, NULL) AS r2
FROM (SELECT unnest(['sqft', 'garage_sqft']) AS feature) LEFT JOIN lines USING (feature)
