-- The rows of `to_test` with the upper tail `p` of the F distribution at `f`, for `d1` and `d2` degrees of freedom.
-- The incomplete beta function is summed as a series, from whichever end converges.
SELECT * EXCLUDE (y, flip, x, a, b, series_sum),
       CASE WHEN f = 0 THEN 1 WHEN isinf(f) THEN 0 WHEN flip THEN series_sum ELSE 1 - series_sum END AS p
FROM (
    SELECT *, list_sum([exp(lgamma(a + b + i) - lgamma(a + i + 1) - lgamma(b) + (a + i) * ln(x) + b * ln(1 - x))
                        FOR i IN range(3000)]) AS series_sum
    FROM (
        SELECT *, CASE WHEN f > 0 AND isfinite(f) THEN d1 * f / (d2 + d1 * f) END AS y,
               y > 0.5 OR d1 * f > 1000 AS flip,
               if(flip AND y IS NOT NULL, d2 / (d2 + d1 * f), y) AS x,
               greatest(if(flip, d2, d1), 1) / 2 AS a, greatest(if(flip, d1, d2), 1) / 2 AS b
        FROM to_test
    )
)
