SELECT parcelid, transactiondate, n_sales, count(*) AS n_latest,
       avg(logerror) FILTER (isfinite(logerror)) AS mean_logerror
FROM {{latest_sale_per_parcel}}
JOIN (SELECT parcelid, count(transactiondate) AS n_sales FROM predictions_2017 GROUP BY ALL) USING (parcelid)
GROUP BY ALL
