SELECT name, n_rows - filled AS num_rows_missing, (n_rows - filled) / nullif(n_rows, 0) AS pct_rows_missing
FROM (SELECT count(1) AS n_rows, count(COLUMNS(*)) FROM {{roll}})
UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE n_rows)))
