WITH parts AS (
    SELECT category, model, scenario, region, element, year, subdim, max(value) AS value
    FROM element_demand JOIN run_categories USING (model, scenario)
    WHERE dim = 'demand' AND subdim <> 'total' AND model <> 'historical' AND category SIMILAR TO 'C[1-8]'
      AND region || element IS NOT NULL AND year + value IS NOT NULL
    GROUP BY ALL
), demands AS (
    SELECT category, model, scenario, region, element, year, round(sum(value), 6) AS demand FROM parts GROUP BY ALL
)
SELECT category, region, element, year, count(*) AS runs, avg(demand) AS mean_demand, max(demand) AS max_demand,
       first(model ORDER BY demand DESC, model, scenario) AS top_model,
       first(scenario ORDER BY demand DESC, model, scenario) AS top_scenario
FROM demands
GROUP BY ALL
