SELECT CASE fips WHEN 6037 THEN 'la' WHEN 6059 THEN 'orange' WHEN 6111 THEN 'ventura' END AS county,
       parcelid, tax_value, bedrooms, baths, sq_feet
FROM home_values
WHERE county IS NOT NULL AND isfinite(tax_value) AND isfinite(bedrooms) AND isfinite(baths) AND isfinite(sq_feet)
