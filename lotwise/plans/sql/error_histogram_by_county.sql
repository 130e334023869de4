WITH to_bin AS (SELECT 0 AS axis, county_name AS series, 10 AS bins, logerror AS x FROM {{county_sales}})
SELECT series AS county_name, bin, low, high, n FROM {{histograms}}
