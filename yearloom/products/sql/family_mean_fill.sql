WITH reported AS (
    SELECT model, scenario, region, year,
           max(value) FILTER (variable = 'GDP|MER') * 1e9 AS gdp,
           max(value) FILTER (variable = 'Population') * 1e6 AS population
    FROM (${included_scope})
    WHERE year >= 2005
    GROUP BY ALL
    HAVING gdp IS NOT NULL AND population IS NOT NULL
), families AS (
    SELECT DISTINCT * FROM run_families
), means AS (
    SELECT ssp, region, year, avg(gdp) AS gdp, avg(population) AS population, count(*) AS donors
    FROM reported JOIN families USING (model, scenario)
    GROUP BY ALL
), to_fill AS (
    SELECT model, scenario FROM run_lists WHERE list_name = 'fill' AND model || scenario IS NOT NULL
    EXCEPT
    SELECT model, scenario FROM reported
), slots AS (
    SELECT *, unnest(generate_series(2005, 2100, 5))::INTEGER AS year
    FROM (SELECT *, unnest((SELECT list(region) FROM region_list)) AS region FROM to_fill)
)
SELECT *, false AS filled, NULL::BIGINT AS donors FROM reported
UNION ALL
SELECT model, scenario, region, year, gdp, population, true, coalesce(donors, 0)
FROM slots LEFT JOIN families USING (model, scenario) LEFT JOIN means USING (ssp, region, year)
