SELECT COLUMNS(lambda c: c IN ('buildingqualitytypeid', 'propertyzoningdesc')
                         OR NOT regexp_matches(c, '(typeid|desc)$')),
       [airconditioningtypeid, architecturalstyletypeid, buildingclasstypeid, heatingorsystemtypeid,
        propertylandusetypeid, storytypeid, typeconstructiontypeid] AS lookup_codes,
       [airconditioningdesc, architecturalstyledesc, buildingclassdesc, heatingorsystemdesc,
        propertylandusedesc, storydesc, typeconstructiondesc] AS lookup_descs
FROM {{acquired}}
