SELECT parcelid,
       TRY_CAST(trunc(calculatedfinishedsquarefeet) AS BIGINT) AS sqft,
       TRY_CAST(trunc(garagetotalsqft) AS BIGINT) AS garage_sqft,
       TRY_CAST(trunc(lotsizesquarefeet) AS BIGINT) AS lot_sqft,
       2017 - TRY_CAST(trunc(yearbuilt) AS BIGINT) AS age,
       TRY_CAST(trunc(structuretaxvaluedollarcnt) AS BIGINT) AS structure_price,
       TRY_CAST(trunc(taxvaluedollarcnt) AS BIGINT) AS price,
       TRY_CAST(trunc(landtaxvaluedollarcnt) AS BIGINT) AS land_price,
       TRY_CAST(trunc(taxamount) AS BIGINT) AS tax_amount,
       TRY_CAST(trunc(bathroomcnt) AS SMALLINT) AS bath,
       TRY_CAST(trunc(bedroomcnt) AS SMALLINT) AS beds,
       round_even(beds * 1e2 / nullif(bath, 0), 0) / 100 AS bed_bath_ratio,
       TRY_CAST(trunc(regionidcity) AS BIGINT) AS city_id,
       TRY_CAST(trunc(regionidzip) AS BIGINT) AS zip,
       TRY_CAST(trunc(latitude) AS BIGINT) AS latitude,
       TRY_CAST(trunc(longitude) AS BIGINT) AS longitude,
       TRY_CAST(trunc(fireplacecnt) AS SMALLINT) AS fireplace,
       TRY_CAST(trunc(garagecarcnt) AS SMALLINT) AS garage,
       TRY_CAST(trunc(hashottuborspa) AS SMALLINT) AS hottub_spa,
       TRY_CAST(CASE WHEN poolcnt = 0 AND pooltypeid10 = 1 THEN 1 ELSE trunc(poolcnt) END AS SMALLINT) AS pool,
       CASE propertycountylandusecode WHEN '010G' THEN 106 WHEN '010M' THEN 107
            ELSE TRY_CAST(regexp_extract(propertycountylandusecode, '^[0-9]+$') AS BIGINT) END AS county_land_code,
       CAST(CASE trunc(fips) WHEN 6037 THEN if(city_id = 12447, 1, 0) WHEN 6111 THEN 2 WHEN 6059 THEN 3 END AS SMALLINT)
           AS county_number,
       ['LA', 'LA_city', 'Ventura', 'Orange'][county_number + 1] AS county_name,
       logerror
FROM {{graded}}
WHERE stages_survived = 8
