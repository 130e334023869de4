WITH cells AS (
    SELECT parcelid, unnest([1, 2, 3]) AS place,
           unnest([propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag]) AS value
    FROM properties_2017
), numbered AS (
    SELECT parcelid, dense_rank() OVER (ORDER BY place, value) - 1 AS number FROM cells WHERE value IS NOT NULL
)
SELECT parcelid, (SELECT count(DISTINCT number) FROM numbered) AS width,
       coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS hot
FROM properties_2017 LEFT JOIN numbered USING (parcelid)
GROUP BY parcelid
