WITH scoped AS (
    ${product_scope}
), needed AS (
    SELECT 'exclude' AS list_name, model, scenario, true AS needed FROM scoped GROUP BY ALL
    HAVING count(DISTINCT region) FILTER (region IN (SELECT region FROM region_list))
           < (SELECT count(*) FROM region_list)
    UNION ALL
    SELECT 'fill', model, scenario, true
    FROM (SELECT model, scenario, count(DISTINCT variable) FILTER (variable IN ('GDP|MER', 'Population')) AS found
          FROM scoped GROUP BY model, scenario, region, year)
    GROUP BY ALL
    HAVING max(found) < 2
    UNION ALL
    SELECT 'wind', model, scenario, true FROM scoped GROUP BY ALL
    HAVING bool_or(variable = 'Capacity|Electricity|Wind')
       AND NOT bool_or(variable IN ('Capacity|Electricity|Wind|Onshore', 'Capacity|Electricity|Wind|Offshore'))
), listed AS (
    SELECT DISTINCT *, true AS listed FROM run_lists
    WHERE list_name IN ('exclude', 'fill', 'wind') AND model || scenario IS NOT NULL
)
SELECT list_name, model, scenario, needed IS TRUE AS needed, listed IS TRUE AS listed
FROM needed FULL JOIN listed USING (list_name, model, scenario)
