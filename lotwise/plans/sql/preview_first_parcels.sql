SELECT CAST(row_number() OVER (ORDER BY parcelid) AS INT) AS position, * FROM {{roll}} ORDER BY parcelid LIMIT 5
