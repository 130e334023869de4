WITH to_scale AS (
    SELECT 0 AS series, parcelid, split, latitude, longitude, county_number,
           COLUMNS('^(.*sqft|age|.*price|tax_amount|bath|beds|bed_bath_ratio)$') AS 'z_\1'
    FROM {{split_sales}}
    WHERE split = 'train'
)
SELECT parcelid, sqft, garage_sqft, lot_sqft, age, structure_price, price, land_price, tax_amount, bath, beds,
       bed_bath_ratio, latitude, longitude, county_number
FROM {{standardized}}
