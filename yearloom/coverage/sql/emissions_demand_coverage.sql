WITH demand AS (
    SELECT DISTINCT struct_pack(model, scenario) AS run FROM element_demand
    WHERE dim = 'demand' AND subdim <> 'total' AND model <> 'historical' AND scenario IS NOT NULL
), emitting AS (
    SELECT struct_pack(model, scenario) AS run FROM (${scope_inputs})
), capturing AS (
    SELECT struct_pack(model, scenario) AS run FROM observations
    WHERE scale = 'r10' AND variable = 'Carbon Sequestration|CCS|Fossil|Energy|Supply|Electricity'
)
SELECT (SELECT count(*) FROM demand) AS demand_runs,
       (SELECT count(*) FROM demand SEMI JOIN emitting USING (run)) AS with_emissions,
       (SELECT count(*) FROM demand SEMI JOIN capturing USING (run)) AS with_ccs_ele
