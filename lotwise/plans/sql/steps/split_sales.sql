WITH to_split AS {{clean_properties}}
FROM {{split}}
