WITH to_correlate AS (
    SELECT county_name AS series, feature, x, logerror AS y
    FROM {{county_sales}} UNPIVOT INCLUDE NULLS (x FOR feature IN (sqft, garage_sqft, lot_sqft, age))
)
SELECT series AS county_name, feature, coalesce(max(n), 0) AS n,
       max(r) FILTER (method = 'pearson') AS pearson_r, round(max(p) FILTER (method = 'pearson'), 3) AS pearson_p,
       max(r) FILTER (method = 'spearman') AS spearman_rho, round(max(p) FILTER (method = 'spearman'), 3) AS spearman_p
FROM (SELECT DISTINCT series, feature FROM to_correlate) LEFT JOIN {{correlated}} USING (series, feature)
GROUP BY series, feature
