WITH roll AS {{roll}}
SELECT parcelid, zero_column, propertylandusetypeid, calculatedfinishedsquarefeet, lotsizesquarefeet, bedroomcnt
FROM (
    SELECT parcelid, zero_column
    FROM roll UNPIVOT (value FOR zero_column IN (calculatedfinishedsquarefeet, lotsizesquarefeet, bedroomcnt))
    WHERE value = 0
) JOIN roll USING (parcelid)
