WITH sales AS (
    SELECT feature, CAST(x AS DOUBLE) AS x, abs(logerror) AS y
    FROM {{clean_properties}} UNPIVOT (x FOR feature IN (sqft, garage_sqft))
), lines AS (
    SELECT feature, n, slope, intercept, min(x) AS low, max(x) AS high, avg(x) AS middle, n * var_pop(x) AS spread,
           sum((y - intercept - slope * x) ** 2) / (n - 2) AS noise
    FROM sales JOIN {{error_trend_lines}} USING (feature)
    WHERE n >= 3 AND slope IS NOT NULL
    GROUP BY feature, n, slope, intercept
), critical AS (
    -- Student's t quantile as a series around the normal one. It is good to nine digits from 100 degrees on.
    SELECT *, 1.959963984540054e0 AS z,
           z + (z ** 3 + z) / (4 * (n - 2)) + (5 * z ** 5 + 16 * z ** 3 + 3 * z) / (96 * (n - 2) ** 2)
             + (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / (384 * (n - 2) ** 3)
             + (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / (92160 * (n - 2) ** 4) AS t
    FROM lines
), points AS (
    SELECT feature, point, low + point * (high - low) / 99 AS x, intercept + slope * x AS fitted,
           t * sqrt(noise * (1 / n + (x - middle) ** 2 / spread)) AS margin
    FROM (SELECT *, CAST(unnest(range(100)) AS INT) AS point FROM critical)
)
SELECT feature, point, x, fitted, fitted - margin AS ci_low, fitted + margin AS ci_high FROM points
