WITH used AS (
    SELECT 'parcelid' AS key_column, parcelid AS key FROM predictions_2017
    UNION ALL
    SELECT key_column, key
    FROM (SELECT COLUMNS('typeid$') FROM properties_2017) UNPIVOT INCLUDE NULLS (key FOR key_column IN (COLUMNS(*)))
), listed AS (
    SELECT 'parcelid' AS key_column, parcelid AS key FROM properties_2017
    UNION ALL SELECT 'airconditioningtypeid', airconditioningtypeid FROM airconditioningtype
    UNION ALL SELECT 'architecturalstyletypeid', architecturalstyletypeid FROM architecturalstyletype
    UNION ALL SELECT 'buildingclasstypeid', buildingclasstypeid FROM buildingclasstype
    UNION ALL SELECT 'heatingorsystemtypeid', heatingorsystemtypeid FROM heatingorsystemtype
    UNION ALL SELECT 'propertylandusetypeid', propertylandusetypeid FROM propertylandusetype
    UNION ALL SELECT 'storytypeid', storytypeid FROM storytype
    UNION ALL SELECT 'typeconstructiontypeid', typeconstructiontypeid FROM typeconstructiontype
), links AS (
    SELECT CASE target_table WHEN 'properties_2017' THEN 'parcelid' ELSE target_table || 'id' END AS key_column, *
    FROM unnest(['properties_2017', 'airconditioningtype', 'architecturalstyletype', 'buildingclasstype',
                 'heatingorsystemtype', 'propertylandusetype', 'storytype', 'typeconstructiontype']) t(target_table)
), paired AS (
    SELECT key_column, used.key_column AS row_marker, used.key AS used_key, listed.key AS listed_key
    FROM used FULL JOIN listed USING (key_column, key)
)
SELECT key_column, target_table,
       count(row_marker) AS n_rows,
       count(row_marker) - count(used_key) AS n_null,
       count(used_key) FILTER (listed_key IS NOT NULL) AS n_matched,
       count(used_key) FILTER (listed_key IS NULL) AS n_unmatched,
       count(DISTINCT used_key) FILTER (listed_key IS NULL) AS unmatched_keys,
       count(listed_key) FILTER (used_key IS NULL) AS unused_keys
FROM links LEFT JOIN paired USING (key_column)
GROUP BY ALL
