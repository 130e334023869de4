WITH to_average AS (
    SELECT regionidzip AS series, logerror
    FROM predictions_2017 JOIN properties_2017 USING (parcelid)
    WHERE isfinite(regionidzip) AND isfinite(logerror)
), means AS (
    SELECT *, (SELECT avg(logerror) FROM to_average) AS overall_mean FROM {{mean_errors}}
), to_test AS (
    SELECT *, (mean_logerror - overall_mean) / (nullif(std, 0) / sqrt(n)) AS t, t * t AS f, 1 AS d1, n - 1 AS d2
    FROM means
)
SELECT series AS regionidzip, n, mean_logerror, std, overall_mean, t, round(p, 3) AS p_value,
       coalesce(p < 0.05, false) AS significant
FROM {{tested}}
