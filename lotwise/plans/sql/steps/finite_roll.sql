-- The roll with NaN and infinities as null, and each parcel's county.
SELECT *,
       CASE WHEN fips = 6037 AND regionidcity = 12447 THEN 'LA_city'
            WHEN fips = 6037 THEN 'LA' WHEN fips = 6059 THEN 'Orange' WHEN fips = 6111 THEN 'Ventura' END AS county_name
FROM (
    SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR isfinite(TRY_CAST(COLUMNS(*) AS DOUBLE)) THEN COLUMNS(*) END
    FROM properties_2017
)
