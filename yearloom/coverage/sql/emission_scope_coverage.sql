WITH demand AS (
    SELECT DISTINCT model, scenario, true AS in_demand FROM element_demand
    WHERE dim = 'demand' AND subdim <> 'total' AND model <> 'historical' AND scenario IS NOT NULL
)
SELECT scope, count(model) AS runs, count(in_demand) AS demand_runs_with,
       (SELECT count(*) FROM demand) - count(in_demand) AS demand_runs_without
FROM unnest(['total', 'ele', 'trp', 'ccs_ele', 'beccs_ele', 'beccs_energy_supply', 'dac']) AS scopes(scope)
LEFT JOIN (SELECT DISTINCT model, scenario, scope FROM (${scope_inputs})) USING (scope)
LEFT JOIN demand USING (model, scenario)
GROUP BY scope
