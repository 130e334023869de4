WITH to_describe AS (FROM mall_customers),
to_bin AS (
    SELECT 'spending_score' AS axis, 0 AS series, 10 AS bins, CAST(spending_score AS DOUBLE) AS x FROM mall_customers
),
counts AS (
    FROM (SELECT count(1) AS n_rows, count(COLUMNS(*)) FROM mall_customers)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n_rows)))
)
SELECT name, filled AS n, n_rows - filled AS n_missing, mean, std, min_value, p25, p50, p75, max_value, bin_counts
FROM counts
LEFT JOIN {{column_statistics}} USING (name)
LEFT JOIN (SELECT axis AS name, list(n ORDER BY bin) AS bin_counts FROM {{histograms}} GROUP BY ALL) USING (name)
