WITH wind_list AS (
    SELECT model, scenario FROM run_lists WHERE list_name = 'wind'
), points AS (
    SELECT model, scenario, bool_or(variable = 'Capacity|Electricity|Wind|Onshore') AS has_onshore
    FROM (${included_scope})
    WHERE model IN (SELECT model FROM wind_list) AND scenario IN (SELECT scenario FROM wind_list)
    GROUP BY model, scenario, region, year
    HAVING bool_or(variable = 'Capacity|Electricity|Wind')
)
SELECT model, scenario,
       EXISTS (SELECT 1 FROM wind_list AS w WHERE w.model = p.model AND w.scenario = p.scenario) AS pair_listed,
       count(*) AS relabelled, count(*) FILTER (has_onshore) AS collisions
FROM points AS p
GROUP BY model, scenario
