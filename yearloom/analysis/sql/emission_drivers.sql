WITH complete AS (
    SELECT scale, model, scenario, region, year,
           max(value) FILTER (variable = 'Population') AS p,
           max(value) FILTER (variable = 'GDP|MER') AS g,
           max(value) FILTER (variable = 'Final Energy') AS e,
           max(value) FILTER (variable = 'Emissions|CO2') AS c
    FROM observations
    GROUP BY ALL
    HAVING p > 0 AND g > 0 AND e > 0 AND c IS NOT NULL
)
SELECT scale, model, scenario, region, n.year,
       n.p / b.p AS population_factor,
       (n.g / n.p) / (b.g / b.p) AS income_factor,
       (n.e / n.g) / (b.e / b.g) AS energy_factor,
       (n.c / n.e) / (b.c / b.e) AS carbon_factor,
       n.c / b.c AS emission_factor
FROM complete AS n JOIN complete AS b USING (scale, model, scenario, region)
WHERE n.year > 2020 AND b.year = 2020 AND b.c > 0
