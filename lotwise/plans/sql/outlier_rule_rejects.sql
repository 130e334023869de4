SELECT parcelid, transactiondate, CASE WHEN isfinite(sale.logerror) THEN sale.logerror END AS logerror,
       [rule FOR rule IN [
           if(regionidzip <= 99950, NULL, 'zip'),
           if(bathroomcnt <> 0 AND bathroomcnt < 7, NULL, 'bath'),
           if(bedroomcnt <> 0 AND bedroomcnt < 7, NULL, 'beds'),
           if(calculatedfinishedsquarefeet BETWEEN 300 AND 6000, NULL, 'sqft'),
           if(abs(sale.logerror) < 0.55, NULL, 'logerror'),
           if(unitcnt IN (2, 3), 'unit', NULL)
       ] IF rule IS NOT NULL] AS broken_rules
FROM predictions_2017 sale JOIN {{finite_roll}} USING (parcelid)
WHERE len(broken_rules) > 0
