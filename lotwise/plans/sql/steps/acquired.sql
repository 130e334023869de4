WITH described_roll AS {{described_roll}}
SELECT described_roll.*, logerror, transactiondate
FROM described_roll JOIN {{latest_sale_per_parcel}} USING (parcelid)
WHERE propertylandusedesc = 'Single Family Residential' AND year(transactiondate) <= 2017
  AND latitude IS NOT NULL AND longitude IS NOT NULL
