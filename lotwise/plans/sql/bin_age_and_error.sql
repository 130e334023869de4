SELECT parcelid, transactiondate, CASE WHEN isfinite(sale.logerror) THEN sale.logerror END AS logerror,
       2017 - yearbuilt AS age, age_bins,
       CASE WHEN sale.logerror <= -0.55 THEN NULL
            WHEN sale.logerror <= -0.25 THEN '(-0.55, -0.25]'
            WHEN sale.logerror <= 0 THEN '(-0.25, 0.0]'
            WHEN sale.logerror <= 0.25 THEN '(0.0, 0.25]'
            WHEN sale.logerror <= 0.55 THEN '(0.25, 0.55]' END AS log_bins
FROM predictions_2017 sale
JOIN {{finite_roll}} USING (parcelid)
LEFT JOIN {{age_bands}} ON 2017 - yearbuilt > low AND 2017 - yearbuilt <= high
