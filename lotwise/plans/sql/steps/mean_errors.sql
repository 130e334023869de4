-- The mean `logerror` of each `series` in `to_average`, with its 95% interval.
SELECT series, count(*) AS n, avg(logerror) AS mean_logerror, stddev_samp(logerror) AS std,
       mean_logerror - 1.96 * std / sqrt(n) AS ci_low, mean_logerror + 1.96 * std / sqrt(n) AS ci_high,
       avg(abs(logerror)) AS mean_abs_logerror
FROM to_average
WHERE isfinite(logerror) AND series IS NOT NULL
GROUP BY series
