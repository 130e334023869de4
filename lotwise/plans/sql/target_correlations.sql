WITH to_correlate AS (
    FROM (SELECT 0 AS series, tax_value AS y, * EXCLUDE (parcelid, fips) FROM home_values)
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (series, y))))
), variables AS (
    SELECT 'simple' AS feature_set, unnest(['tax_value', 'bedrooms', 'baths', 'sq_feet']) AS feature
    UNION ALL
    SELECT 'complex', unnest(['tax_value', 'bedrooms', 'bath_adv', 'squared_sq_feet', 'lot_size', 'year_built'])
)
SELECT feature_set, feature AS name, coalesce(n, 0) AS n, any_r AS r,
       CAST(row_number() OVER (PARTITION BY feature_set ORDER BY round(any_r, 12) DESC NULLS LAST, feature) AS INT)
           AS position
FROM variables LEFT JOIN (FROM {{correlated}} WHERE method = 'pearson') USING (feature)
