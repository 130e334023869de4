WITH to_clean AS {{acquired}},
stages AS (
    SELECT position, stage,
           CASE position WHEN 1 THEN (SELECT count(*) FROM to_clean)
                ELSE (SELECT count(*) FROM {{graded}} WHERE stages_survived >= position) END AS rows_left
    FROM (VALUES (1, 'acquired'), (2, 'merged'), (3, 'complete'), (4, 'zip'), (5, 'rooms'), (6, 'sqft'),
                 (7, 'logerror'), (8, 'unit')) t(position, stage)
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY position) - rows_left, 0) AS rows_removed FROM stages
