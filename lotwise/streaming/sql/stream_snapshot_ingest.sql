WITH loaded AS (
    SELECT line_id, count(*) - count(field) AS nulls FROM {{extract_fields}} GROUP BY ALL HAVING bool_and(is_readable)
), files AS (
    SELECT file_name, count(*) AS n_lines,
           count(*) FILTER (line_text = '' OR starts_with(line_text, 'parcelid,')) AS n_skipped,
           count(nulls) AS n_loaded, CAST(coalesce(sum(nulls), 0) AS BIGINT) AS n_null_values
    FROM snapshot_lines LEFT JOIN loaded USING (line_id)
    GROUP BY ALL
)
SELECT file_name, n_lines, n_skipped, n_lines - n_skipped - n_loaded AS n_rejected, n_loaded, n_null_values FROM files
