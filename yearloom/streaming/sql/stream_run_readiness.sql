WITH deliveries AS (
    SELECT model, scenario, region, variable, min(submitted_at) AS delivered_at
    FROM (${submitted_cells})
    WHERE scale = 'r10' AND variable IN (
        'Secondary Energy|Electricity',
        'Secondary Energy|Electricity|Solar',
        'Secondary Energy|Electricity|Wind',
        'Emissions|CO2|Energy|Supply|Electricity')
    GROUP BY ALL
)
SELECT model, scenario, region, count(variable)::INTEGER AS delivered,
       CASE WHEN count(variable) = 4 THEN max(delivered_at) END AS ready_at
FROM (SELECT DISTINCT model, scenario, region FROM submissions WHERE scale = 'r10')
LEFT JOIN deliveries USING (model, scenario, region)
GROUP BY ALL
