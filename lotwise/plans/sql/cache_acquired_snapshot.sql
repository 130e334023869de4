SELECT * REPLACE (
    nullif(propertycountylandusecode, '') AS propertycountylandusecode,
    nullif(propertyzoningdesc, '') AS propertyzoningdesc,
    nullif(taxdelinquencyflag, '') AS taxdelinquencyflag,
    [nullif(description, '') FOR description IN lookup_descs] AS lookup_descs
)
FROM {{acquire_properties}}
