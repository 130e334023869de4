SELECT parcelid, value,
       CASE WHEN value IS NOT NULL
            THEN rank() OVER (ORDER BY value NULLS LAST) + (count(*) OVER (PARTITION BY value) - 1) / 2
       END AS average_rank
FROM (SELECT parcelid, taxvaluedollarcnt AS value FROM {{finite_roll}})
