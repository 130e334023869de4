-- The finite values `x` of `to_bin`, each with its bin among the `bins` that span its `axis`.
SELECT *, CAST(least(floor(bins * (x - first_edge) / (last_edge - first_edge)), bins - 1) AS INT) AS bin
FROM (
    SELECT *,
           min(x) OVER same_axis - if(min(x) OVER same_axis = max(x) OVER same_axis, 0.5, 0) AS first_edge,
           max(x) OVER same_axis + if(min(x) OVER same_axis = max(x) OVER same_axis, 0.5, 0) AS last_edge
    FROM to_bin
    WHERE isfinite(x)
    WINDOW same_axis AS (PARTITION BY axis)
)
