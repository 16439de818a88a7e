-- The largest value of every observation key.
SELECT scale, model, scenario, region, variable, year, max(value) AS value FROM observations GROUP BY ALL
