-- The roll with its seven descriptions.
WITH roll AS {{roll}}
SELECT roll.*, airconditioningdesc, architecturalstyledesc, buildingclassdesc, heatingorsystemdesc,
       propertylandusedesc, storydesc, typeconstructiondesc
FROM roll
NATURAL LEFT JOIN airconditioningtype
NATURAL LEFT JOIN architecturalstyletype
NATURAL LEFT JOIN buildingclasstype
NATURAL LEFT JOIN heatingorsystemtype
NATURAL LEFT JOIN propertylandusetype
NATURAL LEFT JOIN storytype
NATURAL LEFT JOIN typeconstructiontype
