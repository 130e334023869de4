SELECT series, count(*) AS n, q1, median, q3,
       min(x) FILTER (x >= lower_fence) AS whisker_low, max(x) FILTER (x <= upper_fence) AS whisker_high,
       count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS n_outliers
FROM {{fenced}}
GROUP BY ALL
