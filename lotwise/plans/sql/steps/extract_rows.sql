-- The good extract lines as typed rows.
SELECT line_id,
       CAST(f['parcelid'] AS BIGINT) AS parcelid,
       CAST(f['id'] AS BIGINT) AS id,
       CAST(f['airconditioningtypeid'] AS BIGINT) AS airconditioningtypeid,
       CAST(f['architecturalstyletypeid'] AS BIGINT) AS architecturalstyletypeid,
       CAST(f['basementsqft'] AS DOUBLE) AS basementsqft,
       CAST(f['bathroomcnt'] AS DOUBLE) AS bathroomcnt,
       CAST(f['bedroomcnt'] AS DOUBLE) AS bedroomcnt,
       CAST(f['buildingclasstypeid'] AS BIGINT) AS buildingclasstypeid,
       CAST(f['buildingqualitytypeid'] AS BIGINT) AS buildingqualitytypeid,
       CAST(f['calculatedbathnbr'] AS DOUBLE) AS calculatedbathnbr,
       CAST(f['finishedfloor1squarefeet'] AS DOUBLE) AS finishedfloor1squarefeet,
       CAST(f['calculatedfinishedsquarefeet'] AS DOUBLE) AS calculatedfinishedsquarefeet,
       CAST(f['finishedsquarefeet12'] AS DOUBLE) AS finishedsquarefeet12,
       CAST(f['finishedsquarefeet50'] AS DOUBLE) AS finishedsquarefeet50,
       CAST(f['finishedsquarefeet6'] AS DOUBLE) AS finishedsquarefeet6,
       CAST(f['fips'] AS DOUBLE) AS fips,
       CAST(f['fireplacecnt'] AS DOUBLE) AS fireplacecnt,
       CAST(f['fullbathcnt'] AS DOUBLE) AS fullbathcnt,
       CAST(f['garagecarcnt'] AS DOUBLE) AS garagecarcnt,
       CAST(f['garagetotalsqft'] AS DOUBLE) AS garagetotalsqft,
       CAST(f['hashottuborspa'] AS DOUBLE) AS hashottuborspa,
       CAST(f['heatingorsystemtypeid'] AS BIGINT) AS heatingorsystemtypeid,
       CAST(f['latitude'] AS DOUBLE) AS latitude,
       CAST(f['longitude'] AS DOUBLE) AS longitude,
       CAST(f['lotsizesquarefeet'] AS DOUBLE) AS lotsizesquarefeet,
       CAST(f['poolcnt'] AS DOUBLE) AS poolcnt,
       CAST(f['poolsizesum'] AS DOUBLE) AS poolsizesum,
       CAST(f['pooltypeid10'] AS DOUBLE) AS pooltypeid10,
       CAST(f['pooltypeid2'] AS DOUBLE) AS pooltypeid2,
       CAST(f['pooltypeid7'] AS DOUBLE) AS pooltypeid7,
       f['propertycountylandusecode'] AS propertycountylandusecode,
       CAST(f['propertylandusetypeid'] AS BIGINT) AS propertylandusetypeid,
       f['propertyzoningdesc'] AS propertyzoningdesc,
       CAST(f['rawcensustractandblock'] AS DOUBLE) AS rawcensustractandblock,
       CAST(f['regionidcity'] AS DOUBLE) AS regionidcity,
       CAST(f['regionidcounty'] AS DOUBLE) AS regionidcounty,
       CAST(f['regionidneighborhood'] AS DOUBLE) AS regionidneighborhood,
       CAST(f['regionidzip'] AS DOUBLE) AS regionidzip,
       CAST(f['roomcnt'] AS DOUBLE) AS roomcnt,
       CAST(f['storytypeid'] AS BIGINT) AS storytypeid,
       CAST(f['typeconstructiontypeid'] AS BIGINT) AS typeconstructiontypeid,
       CAST(f['unitcnt'] AS DOUBLE) AS unitcnt,
       CAST(f['yardbuildingsqft17'] AS DOUBLE) AS yardbuildingsqft17,
       CAST(f['yardbuildingsqft26'] AS DOUBLE) AS yardbuildingsqft26,
       CAST(f['yearbuilt'] AS DOUBLE) AS yearbuilt,
       CAST(f['fireplaceflag'] AS DOUBLE) AS fireplaceflag,
       CAST(f['structuretaxvaluedollarcnt'] AS DOUBLE) AS structuretaxvaluedollarcnt,
       CAST(f['taxvaluedollarcnt'] AS DOUBLE) AS taxvaluedollarcnt,
       CAST(f['assessmentyear'] AS DOUBLE) AS assessmentyear,
       CAST(f['landtaxvaluedollarcnt'] AS DOUBLE) AS landtaxvaluedollarcnt,
       CAST(f['taxamount'] AS DOUBLE) AS taxamount,
       f['taxdelinquencyflag'] AS taxdelinquencyflag,
       CAST(f['censustractandblock'] AS DOUBLE) AS censustractandblock,
       CAST(f['logerror'] AS DOUBLE) AS logerror,
       CAST(f['transactiondate'] AS DATE) AS transactiondate,
       f['airconditioningdesc'] AS airconditioningdesc,
       f['architecturalstyledesc'] AS architecturalstyledesc,
       f['buildingclassdesc'] AS buildingclassdesc,
       f['heatingorsystemdesc'] AS heatingorsystemdesc,
       f['propertylandusedesc'] AS propertylandusedesc,
       f['storydesc'] AS storydesc,
       f['typeconstructiondesc'] AS typeconstructiondesc
FROM (
    SELECT line_id, map(list(name), list(field)) AS f FROM {{extract_fields}} GROUP BY ALL HAVING bool_and(is_readable)
)
