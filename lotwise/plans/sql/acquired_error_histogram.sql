WITH to_bin AS (SELECT 0 AS axis, 0 AS series, 50 AS bins, logerror AS x FROM {{acquired}})
SELECT bin, low, high, n FROM {{histograms}}
