WITH inputs AS (
    ${supply_inputs}
), points AS (
    SELECT struct_pack(model, scenario, region, variable) AS series, year, max(value) AS value
    FROM inputs GROUP BY ALL
), yearly AS (
    SELECT unnest(series), year, greatest(value, 0) AS value FROM (${yearly_natural})
)
SELECT own.model, own.scenario, own.region, own.variable, (${first_unit}) AS unit, own.year,
       coalesce(source.value, own.value) AS value
FROM yearly AS own
LEFT JOIN run_corrections AS c ON c.model = own.model AND c.target_scenario = own.scenario
LEFT JOIN yearly AS source
    ON source.model = own.model AND source.scenario = c.source_scenario AND source.region = own.region
   AND source.variable = own.variable AND source.year = own.year
