WITH to_clean AS {{acquired}}
SELECT * FROM {{cleaned}}
