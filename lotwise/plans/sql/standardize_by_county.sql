WITH to_scale AS (
    SELECT county_name AS series, parcelid, split, logerror,
           COLUMNS('^(garage.*|age|bed.*|fireplace|bath|land_price|lot_sqft|tax_amount|hottub_spa)$') AS 'z_\1'
    FROM {{county_sales}}
)
SELECT parcelid, series AS county_name, split, garage_sqft, age, beds, garage, fireplace, bath, land_price,
       bed_bath_ratio, lot_sqft, tax_amount, hottub_spa, logerror
FROM {{standardized}}
