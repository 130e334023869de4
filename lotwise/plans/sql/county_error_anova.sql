WITH sales AS (
    SELECT county_name, logerror, avg(logerror) OVER () AS overall_mean,
           avg(logerror) OVER (PARTITION BY county_name) AS county_mean
    FROM {{county_sales}}
), to_test AS (
    SELECT CAST(count(DISTINCT county_name) AS INT) AS n_groups, count(*) AS n,
           coalesce(sum((county_mean - overall_mean) ** 2), 0) AS ss_between,
           coalesce(sum((logerror - county_mean) ** 2), 0) AS ss_within, n_groups - 1 AS d1, n - n_groups AS d2,
           CASE WHEN n_groups > 1 AND ss_within > 0 THEN (ss_between / d1) / (ss_within / d2) END AS f
    FROM sales
)
SELECT n_groups, n, ss_between, ss_within, round(f, 3) AS f, round(p, 3) AS p_value FROM {{tested}}
