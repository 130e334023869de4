WITH sales AS (
    SELECT county_name, logerror, min(logerror) OVER () AS low, max(logerror) OVER () AS high, count(*) OVER same AS n,
           stddev_samp(logerror) OVER same * n ** -0.2 AS bandwidth
    FROM {{county_sales}}
    WINDOW same AS (PARTITION BY county_name)
    QUALIFY min(logerror) OVER same < max(logerror) OVER same
), curves AS (
    SELECT county_name, point, x, n, bandwidth,
           avg(exp(-(((x - logerror) / bandwidth) ** 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS height
    FROM (
        SELECT *, low + point * (high - low) / 199 AS x
        FROM (SELECT *, CAST(unnest(range(200)) AS INT) AS point FROM sales)
    )
    GROUP BY county_name, point, x, n, bandwidth
)
SELECT * EXCLUDE (height), if(height < 1e-12, 0, height) AS density FROM curves
