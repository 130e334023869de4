SELECT parcelid, transactiondate, CASE WHEN NOT isnan(logerror) THEN logerror END AS logerror
FROM predictions_2017
WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
QUALIFY rank() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC) = 1
