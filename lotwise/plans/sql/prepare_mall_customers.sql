WITH kept AS (
    SELECT *, CAST('0x' || md5('7:' || customer_id)[:8] AS BIGINT) / 2 ** 32 AS u,
           CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.85 THEN 'validate' ELSE 'test' END AS split
    FROM mall_customers
    QUALIFY age > quantile_cont(age, 0.05) OVER () AND age <= quantile_cont(age, 0.95) OVER ()
), with_levels AS (
    SELECT *, (SELECT list(DISTINCT gender ORDER BY gender) FROM mall_customers WHERE gender <> 'Male') AS levels
    FROM kept
)
SELECT customer_id, split,
       [CAST(level IS NOT DISTINCT FROM gender AS INT) FOR level IN coalesce(levels, [])] AS gender_flags,
       if(split = 'train',
          (age - min(age) OVER same) / greatest(max(age) OVER same - min(age) OVER same, 1),
          age) AS age,
       if(split = 'train',
          (annual_income - min(annual_income) OVER same)
              / greatest(max(annual_income) OVER same - min(annual_income) OVER same, 1),
          annual_income) AS annual_income,
       spending_score
FROM with_levels
WINDOW same AS (PARTITION BY split)
