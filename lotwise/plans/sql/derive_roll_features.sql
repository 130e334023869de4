SELECT parcelid,
       TRY_CAST(trunc(bathroomcnt) AS SMALLINT) AS bath,
       TRY_CAST(trunc(bedroomcnt) AS SMALLINT) AS beds,
       round_even(beds * 1e2 / nullif(bath, 0), 0) / 100 AS bed_bath_ratio,
       2017 - TRY_CAST(trunc(yearbuilt) AS BIGINT) AS age,
       TRY_CAST(trunc(coalesce(fireplacecnt, 0)) AS SMALLINT) AS fireplace,
       TRY_CAST(trunc(coalesce(garagecarcnt, 0)) AS SMALLINT) AS garage,
       TRY_CAST(trunc(coalesce(garagetotalsqft, 0)) AS BIGINT) AS garage_sqft,
       TRY_CAST(trunc(coalesce(hashottuborspa, 0)) AS SMALLINT) AS hottub_spa,
       TRY_CAST(CASE WHEN poolcnt <> 0 THEN trunc(poolcnt) WHEN pooltypeid10 = 1 THEN 1 ELSE 0 END AS SMALLINT) AS pool,
       CASE propertycountylandusecode WHEN '010G' THEN 106 WHEN '010M' THEN 107
            ELSE TRY_CAST(regexp_extract(propertycountylandusecode, '^[0-9]+$') AS BIGINT) END AS county_land_code,
       county_name,
       CAST(list_position(['LA', 'LA_city', 'Ventura', 'Orange'], county_name) - 1 AS SMALLINT) AS county_number
FROM {{finite_roll}}
