FROM {{split_sales}} WHERE county_name IS NOT NULL
