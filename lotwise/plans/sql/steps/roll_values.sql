-- Every cell of the roll as a row, its value in the column for its type.
SELECT name,
       CASE WHEN cell.kind = 'BIGINT' THEN TRY_CAST(cell.text AS BIGINT) END AS value_long,
       CASE WHEN cell.kind = 'DOUBLE' THEN TRY_CAST(cell.text AS DOUBLE) + 0 END AS value_double,
       CASE WHEN cell.kind = 'VARCHAR' THEN cell.text END AS value_text
FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': CAST(COLUMNS(*) AS VARCHAR)} FROM {{roll}})
UNPIVOT (cell FOR name IN (COLUMNS(*)))
