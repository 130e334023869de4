WITH earlier_sales AS (
    SELECT parcelid, transactiondate FROM predictions_2017 WHERE transactiondate < DATE '2017-07-01'
    QUALIFY rank() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC) = 1
), old_state AS (
    SELECT parcelid, max(transactiondate) AS old_date, count(*) AS n
    FROM earlier_sales JOIN {{described_roll}} USING (parcelid)
    WHERE propertylandusedesc = 'Single Family Residential' AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
), new_state AS (
    SELECT parcelid, max(transactiondate) AS new_date, count(*) AS n FROM {{acquired}} GROUP BY ALL
)
SELECT parcelid,
       CASE WHEN old_date IS NULL THEN 'inserted' WHEN new_date IS NULL THEN 'deleted'
            WHEN old_date <> new_date THEN 'updated' ELSE 'unchanged' END AS action,
       old_date, new_date, coalesce(old_state.n, 0) AS old_rows, coalesce(new_state.n, 0) AS new_rows
FROM old_state FULL JOIN new_state USING (parcelid)
