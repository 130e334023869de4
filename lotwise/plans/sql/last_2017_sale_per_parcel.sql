-- Of several sales on the last day, the job takes the one with the greatest error.
SELECT parcelid, transactiondate, CASE WHEN NOT isnan(sale.logerror) THEN sale.logerror END AS logerror,
       fips, latitude, longitude, airconditioningdesc, architecturalstyledesc, buildingclassdesc, heatingorsystemdesc,
       propertylandusedesc, storydesc, typeconstructiondesc
FROM {{described_roll}} JOIN predictions_2017 sale USING (parcelid)
WHERE year(transactiondate) = 2017 AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC, sale.logerror DESC NULLS LAST) = 1
