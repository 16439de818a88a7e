SELECT model, variable,
       count(*) FILTER (value < 0) AS negative_rows,
       count(*) FILTER (value = 0) AS zero_rows,
       count(*) FILTER (value > 0) AS positive_rows,
       min(value) AS min_value,
       max(value) AS max_value
FROM observations
WHERE scale = 'r10' AND starts_with(variable, 'Carbon Sequestration|')
GROUP BY ALL
