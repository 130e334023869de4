WITH to_average AS (
    SELECT coalesce(age_bins, 'outside') AS series, logerror
    FROM {{clean_properties}} LEFT JOIN {{age_bands}} ON age > low AND age <= high
)
SELECT series AS age_bins, n, mean_logerror, std, ci_low, ci_high FROM {{mean_errors}}
