WITH to_bin AS (
    SELECT bins AS axis, 0 AS series, * FROM (SELECT unnest([20, 50]) AS bins, logerror AS x FROM predictions_2017)
)
SELECT axis AS bins, bin, low, high, n FROM {{histograms}}
