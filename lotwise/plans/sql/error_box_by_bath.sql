WITH to_fence AS (SELECT bath AS series, logerror AS x FROM {{clean_properties}} WHERE bath IS NOT NULL)
SELECT * RENAME (series AS bath) FROM {{boxes}}
