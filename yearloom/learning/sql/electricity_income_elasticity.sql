WITH wide AS (
    SELECT model, scenario, region, year,
           max(value) FILTER (variable = 'GDP|MER') AS g,
           max(value) FILTER (variable = 'Population') AS p,
           max(value) FILTER (variable = 'Secondary Energy|Electricity' AND unit IN ('EJ/yr', 'EJ/a')) AS e
    FROM observations
    WHERE scale = 'r10'
    GROUP BY ALL
    HAVING g > 0 AND p > 0 AND e > 0
)
SELECT model, region, count(*) AS points, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept,
       CASE WHEN max(y) - min(y) > 1e-6 THEN corr(y, x) * corr(y, x) END AS r2
FROM (SELECT model, region, ln(g / p) AS x, ln(e / p) AS y FROM wide)
GROUP BY ALL
HAVING count(*) >= 5 AND max(x) - min(x) > 1e-6
