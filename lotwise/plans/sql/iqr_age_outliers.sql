WITH to_fence AS (SELECT *, 0 AS series, CAST(age AS DOUBLE) AS x FROM mall_customers)
SELECT customer_id, gender, age, annual_income, spending_score, lower_fence, upper_fence
FROM {{fenced}}
WHERE x > upper_fence
