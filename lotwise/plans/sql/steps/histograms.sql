-- The count of each `series` in every bin of its axis.
WITH binned AS {{binned}},
every_bin AS (
    SELECT *, CAST(unnest(range(bins)) AS INT) AS bin
    FROM (SELECT DISTINCT axis, series, bins, first_edge, last_edge FROM binned)
)
SELECT axis, series, bin, first_edge + bin * (last_edge - first_edge) / bins AS low,
       first_edge + (bin + 1) * (last_edge - first_edge) / bins AS high, coalesce(n, 0) AS n
FROM every_bin LEFT JOIN (SELECT axis, series, bin, count(*) AS n FROM binned GROUP BY ALL) USING (axis, series, bin)
