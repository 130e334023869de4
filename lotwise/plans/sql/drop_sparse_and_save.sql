WITH cells AS (
    FROM (SELECT row_number() OVER () AS sale, parcelid AS parcel, transactiondate AS day, COLUMNS(*) IS NULL
          FROM {{acquired}})
    UNPIVOT (is_gap FOR name IN (COLUMNS(* EXCLUDE (sale, parcel, day))))
)
SELECT parcel AS parcelid, day AS transactiondate, CAST(count(*) AS INT) AS width,
       CAST(count(*) FILTER (NOT is_gap) AS INT) AS n_filled,
       coalesce(list(name ORDER BY place) FILTER (is_gap), []) AS missing_columns
FROM cells JOIN {{acquired_columns}} USING (name) JOIN {{acquired_layout}} USING (name)
WHERE pct_rows_missing <= 0.25
GROUP BY sale, parcel, day
HAVING n_filled >= floor(0.75 * width)
