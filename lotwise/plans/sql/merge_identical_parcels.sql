SELECT parcelid, n_parcels
FROM (SELECT min(parcelid) AS parcelid, count(*) AS n_parcels, COLUMNS(lambda c: c NOT LIKE '%id') FROM {{roll}}
      GROUP BY ALL)
