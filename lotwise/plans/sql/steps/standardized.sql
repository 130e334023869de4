-- `to_scale` with every column that starts with `z_` standardised by the train rows of its `series`.
SELECT COLUMNS(lambda c: NOT starts_with(c, 'z_')),
       (COLUMNS('^z_(.*)') - avg(if(split = 'train', COLUMNS('^z_(.*)'), NULL)) OVER same)
           / coalesce(nullif(stddev_pop(if(split = 'train', COLUMNS('^z_(.*)'), NULL)) OVER same, 0), 1) AS '\1'
FROM to_scale
WINDOW same AS (PARTITION BY series)
