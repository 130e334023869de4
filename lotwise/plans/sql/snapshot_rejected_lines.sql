WITH shaped AS (
    SELECT line_id, arg_min(name, place) FILTER (NOT is_readable) AS bad_column FROM {{extract_fields}} GROUP BY ALL
)
SELECT line_id, file_name, CASE WHEN shaped.line_id IS NULL THEN 'shape' ELSE 'value' END AS reason, bad_column,
       line_text
FROM snapshot_lines LEFT JOIN shaped USING (line_id)
WHERE line_text <> '' AND NOT starts_with(line_text, 'parcelid,') AND (shaped.line_id IS NULL OR bad_column IS NOT NULL)
