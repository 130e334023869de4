SELECT *, rank() OVER (PARTITION BY name ORDER BY n DESC) AS position
FROM (SELECT *, count(*) AS n FROM {{roll_values}} GROUP BY ALL)
