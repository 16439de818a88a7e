SELECT scale, model, scenario, region, variable, year, count(*) AS row_count,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT value) > 1 AS conflict
FROM observations
GROUP BY ALL
HAVING count(*) > 1
