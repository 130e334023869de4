WITH features AS (
    SELECT feature, keep, coefficient, p_value FROM {{screen_error_drivers}}
    UNION ALL BY NAME
    SELECT unnest(['beds', 'bed_bath_ratio', 'city_id', 'zip', 'county_land_code', 'county_number', 'logerror'])
        AS feature
), decided AS (
    SELECT *,
           CASE WHEN feature IN ('zip', 'city_id') THEN 'computationally_infeasible'
                WHEN feature IN ('latitude', 'longitude') THEN 'added_to_cluster'
                WHEN feature = 'county_land_code' THEN 'theoretically_ruled_out'
                WHEN feature = 'county_number' THEN 'model_split_along_feature_options'
                WHEN feature = 'price' THEN 'correlated_with_other_feature'
                WHEN keep = 'No' THEN 'statistically_insignificant' END AS reason
    FROM features
)
SELECT feature, reason IS NULL AS kept, reason, coefficient, p_value FROM decided
