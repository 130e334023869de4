-- Pearson's and Spearman's correlation `r` of `x` and `y`, with its significance, per `series` and `feature`
-- of `to_correlate`.
WITH pairs AS (
    SELECT series, feature, CAST(x AS DOUBLE) AS x, y FROM to_correlate WHERE isfinite(x) AND isfinite(y)
), both_ways AS (
    SELECT *, 'pearson' AS method FROM pairs
    UNION ALL
    SELECT series, feature,
           rank() OVER (same ORDER BY x) + (count(*) OVER (PARTITION BY series, feature, x) - 1) / 2,
           rank() OVER (same ORDER BY y) + (count(*) OVER (PARTITION BY series, feature, y) - 1) / 2,
           'spearman'
    FROM pairs
    WINDOW same AS (PARTITION BY series, feature)
), to_test AS (
    SELECT series, feature, method, count(*) AS n,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS any_r, if(n >= 3, any_r, NULL) AS r,
           if(abs(r) >= 1, 'inf', r * r * (n - 2) / (1 - r * r)) AS f, 1 AS d1, n - 2 AS d2
    FROM both_ways
    GROUP BY series, feature, method
)
SELECT series, feature, method, n, any_r, r, p FROM {{tested}}
