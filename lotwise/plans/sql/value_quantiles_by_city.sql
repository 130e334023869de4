SELECT regionidcity, n, q[1] AS p05, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p95
FROM (
    SELECT regionidcity, count(*) AS n, quantile_cont(taxvaluedollarcnt, [0.05, 0.25, 0.5, 0.75, 0.95]) AS q
    FROM properties_2017
    WHERE isfinite(regionidcity) AND isfinite(taxvaluedollarcnt)
    GROUP BY ALL
)
