WITH points AS (
    SELECT struct_pack(model, scenario, region, variable) AS series, year, max(value) AS value
    FROM (${supply_inputs})
    GROUP BY ALL
), yearly AS (
    SELECT unnest(series), year, greatest(value, 0) AS value FROM (${yearly_natural})
)
SELECT c.model, target_scenario, source_scenario, count(source.value) AS replaced,
       count(own.value) - count(source.value) AS left_uncorrected,
       max(if(abs(source.value - own.value) < 1e-9, 0, abs(source.value - own.value))) AS max_change
FROM run_corrections AS c
LEFT JOIN yearly AS own ON own.model = c.model AND own.scenario = c.target_scenario
LEFT JOIN yearly AS source
    ON source.model = c.model AND source.scenario = c.source_scenario AND source.region = own.region
   AND source.variable = own.variable AND source.year = own.year
GROUP BY ALL
