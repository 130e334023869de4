SELECT county_name, CAST(date_trunc('month', transactiondate) AS DATE) AS month, count(*) AS n,
       avg(logerror) AS mean_logerror, avg(abs(logerror)) AS mean_abs_logerror,
       count(*) FILTER (abs(logerror) >= 0.55) AS n_extreme
FROM predictions_2017 JOIN {{finite_roll}} USING (parcelid)
WHERE county_name IS NOT NULL AND transactiondate IS NOT NULL AND isfinite(logerror)
GROUP BY ALL
