SELECT scale, model, scenario, region, variable, value, median(value) OVER w AS median,
       value / median(value) OVER w - 1 AS deviation, count(*) OVER w AS peers
FROM (${largest_values})
WHERE year = 2020
  AND variable IN ('Emissions|CO2', 'Final Energy', 'Secondary Energy|Electricity', 'GDP|MER', 'Population')
WINDOW w AS (PARTITION BY scale, region, variable)
QUALIFY peers >= 5 AND median > 0 AND abs(deviation) > 0.25 + 1e-9
