WITH to_clean AS {{extract_rows}}
SELECT * FROM {{cleaned}}
