WITH to_correlate AS (
    SELECT 0 AS series, feature, x, tax_value AS y
    FROM home_values UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (parcelid, fips, tax_value))))
)
SELECT feature, coalesce(n, 0) AS n, r AS rho, round(p, 3) AS p_value
FROM unnest(['bedrooms', 'baths', 'sq_feet', 'bath_adv', 'squared_sq_feet', 'lot_size', 'year_built']) t(feature)
LEFT JOIN (FROM {{correlated}} WHERE method = 'spearman') USING (feature)
