-- One row per field of each well-shaped extract line, with its column and whether it can be read as that type.
WITH raw_fields AS (
    SELECT line_id, unnest(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)) AS raw,
           unnest(range(63)) AS place
    FROM snapshot_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){63}')
      AND NOT starts_with(line_text, 'parcelid,')
)
SELECT line_id, place, name,
       nullif(CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END, '') AS field,
       field IS NULL OR coalesce(CASE kind
           WHEN 'BIGINT' THEN regexp_full_match(field, '[+-]?[0-9]+(\.0)?') AND TRY_CAST(field AS BIGINT) IS NOT NULL
           WHEN 'DOUBLE' THEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              AND isfinite(TRY_CAST(field AS DOUBLE))
           WHEN 'DATE' THEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(TRY_CAST(field AS DATE)) > 0
           ELSE true
       END, false) AS is_readable
FROM raw_fields JOIN {{acquired_layout}} USING (place)
