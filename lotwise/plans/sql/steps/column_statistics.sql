-- Statistics over the finite values of each numeric column of `to_describe`.
SELECT name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (
    SELECT CASE WHEN typeof(COLUMNS(*)) IN ('BIGINT', 'DOUBLE') THEN TRY_CAST(COLUMNS(*) AS DOUBLE) END FROM to_describe
) UNPIVOT (x FOR name IN (COLUMNS(*)))
WHERE isfinite(x)
GROUP BY name
