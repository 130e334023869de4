-- The merged rows of `to_clean`, each with the number of cleaning stages that it survives.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(fireplacecnt, 0) AS fireplacecnt, coalesce(fullbathcnt, 0) AS fullbathcnt,
        coalesce(garagecarcnt, 0) AS garagecarcnt, coalesce(garagetotalsqft, 0) AS garagetotalsqft,
        coalesce(hashottuborspa, 0) AS hashottuborspa, coalesce(poolcnt, 0) AS poolcnt,
        coalesce(pooltypeid10, 0) AS pooltypeid10, coalesce(pooltypeid2, 0) AS pooltypeid2,
        coalesce(pooltypeid7, 0) AS pooltypeid7, coalesce(unitcnt, 0) AS unitcnt
    )
    FROM (
        SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR isfinite(TRY_CAST(COLUMNS(*) AS DOUBLE)) THEN COLUMNS(*) END
        FROM to_clean
    )
), merged AS MATERIALIZED (
    SELECT row_number() OVER () AS rowid, *
    FROM (SELECT min(parcelid) AS parcelid, COLUMNS(lambda c: c NOT LIKE '%id') FROM filled GROUP BY ALL)
), gaps AS (
    SELECT rowid
    FROM (SELECT rowid, COLUMNS(lambda c: c NOT LIKE '%id') IS NULL FROM merged)
    UNPIVOT (is_gap FOR name IN (COLUMNS(* EXCLUDE rowid)))
    QUALIFY is_gap AND avg(CAST(is_gap AS INT)) OVER (PARTITION BY name) <= 0.25
)
SELECT *,
       CASE WHEN rowid IN (FROM gaps) THEN 2
            WHEN (regionidzip <= 99950) IS NOT TRUE THEN 3
            WHEN (bathroomcnt <> 0 AND bathroomcnt < 7 AND bedroomcnt <> 0 AND bedroomcnt < 7) IS NOT TRUE THEN 4
            WHEN (calculatedfinishedsquarefeet BETWEEN 300 AND 6000) IS NOT TRUE THEN 5
            WHEN (abs(logerror) < 0.55) IS NOT TRUE THEN 6
            WHEN unitcnt IN (2, 3) THEN 7
            ELSE 8 END AS stages_survived
FROM merged
