SELECT name, replace(lower(facts.kind), 'varchar', 'string') AS data_type, facts.n_rows AS n_rows,
       facts.n_rows - facts.filled AS num_rows_missing, num_rows_missing / nullif(n_rows, 0) AS pct_rows_missing
FROM (SELECT {'kind': typeof(any_value(COLUMNS(*))), 'filled': count(COLUMNS(*)), 'n_rows': count(1)} FROM {{acquired}})
UNPIVOT (facts FOR name IN (COLUMNS(*)))
