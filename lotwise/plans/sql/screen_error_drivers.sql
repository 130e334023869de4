WITH features AS (
    SELECT unnest(['sqft', 'garage_sqft', 'lot_sqft', 'age', 'structure_price', 'price', 'land_price', 'tax_amount',
                   'bath', 'latitude', 'longitude', 'fireplace', 'garage', 'hottub_spa', 'pool']) AS feature
), to_correlate AS (
    SELECT 0 AS series, feature, x, abs(logerror) AS y
    FROM {{split_sales}} UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (county_name, logerror, split))))
    WHERE split = 'train'
), tests AS (
    SELECT feature, coalesce(n, 0) AS n, r AS coefficient, round(p, 6) AS p_value, 1 - p_value AS minus_p
    FROM features LEFT JOIN (FROM {{correlated}} WHERE method = 'pearson') USING (feature)
)
SELECT *, CAST(if(minus_p IS NULL, NULL, rank() OVER (ORDER BY minus_p DESC NULLS LAST)) AS INT) AS position,
       if(minus_p >= 0.95, 'Yes', 'No') AS keep
FROM tests
