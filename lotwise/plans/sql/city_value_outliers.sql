WITH to_fence AS (
    SELECT parcelid, regionidcity AS series, taxvaluedollarcnt AS x FROM properties_2017 WHERE isfinite(regionidcity)
)
SELECT parcelid, series AS regionidcity, x AS taxvaluedollarcnt, lower_fence, upper_fence,
       if(x < lower_fence, 'low', 'high') AS side
FROM {{fenced}}
WHERE x NOT BETWEEN lower_fence AND upper_fence
