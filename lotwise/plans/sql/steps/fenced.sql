-- The finite values `x` of `to_fence`, each with the quartiles and fences of its `series`.
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT *, quantile_cont(x, 0.25) OVER same AS q1, median(x) OVER same AS median,
           quantile_cont(x, 0.75) OVER same AS q3
    FROM to_fence
    WHERE isfinite(x)
    WINDOW same AS (PARTITION BY series)
)
