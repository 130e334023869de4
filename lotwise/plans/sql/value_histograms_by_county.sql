WITH to_bin AS (
    SELECT axis, fips AS series, if(axis IN ('tax_value', 'sq_feet'), 50, 4) AS bins, x
    FROM home_values UNPIVOT (x FOR axis IN (tax_value, sq_feet, bedrooms, baths))
    WHERE fips IS NOT NULL
)
SELECT axis AS name, series AS fips, bin, low, high, n FROM {{histograms}}
