-- The name, type and place of each of the 62 acquired columns.
SELECT column_name AS name, column_type AS kind, row_number() OVER () AS place
FROM (
    DESCRIBE SELECT properties_2017.*, logerror, transactiondate, '' AS airconditioningdesc,
                    '' AS architecturalstyledesc, '' AS buildingclassdesc, '' AS heatingorsystemdesc,
                    '' AS propertylandusedesc, '' AS storydesc, '' AS typeconstructiondesc
    FROM properties_2017 JOIN predictions_2017 USING (parcelid)
)
