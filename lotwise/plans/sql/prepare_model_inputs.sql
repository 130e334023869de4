WITH to_scale AS (
    SELECT 0 AS series, parcelid, split, land_price, hottub_spa, county_name, logerror,
           COLUMNS('^(garage_sqft|age|beds|garage|fireplace|bath|bed_bath_ratio|lot_sqft|tax_amount)$') AS 'z_\1'
    FROM {{split_sales}}
)
SELECT parcelid, split, garage_sqft, age, beds, garage, fireplace, bath, bed_bath_ratio, lot_sqft, tax_amount,
       land_price, hottub_spa, if(county_name = 'Orange', 1, 0) AS county_orange,
       if(county_name = 'Ventura', 1, 0) AS county_ventura, if(county_name = 'LA', 1, 0) AS county_la, logerror
FROM {{standardized}}
