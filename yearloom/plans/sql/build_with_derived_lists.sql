WITH derived AS MATERIALIZED (
    SELECT list_name, model, scenario FROM (${run_list_audit}) WHERE needed
), measures AS (
    WITH run_lists AS (SELECT * FROM derived WHERE list_name <> 'wind')
    SELECT 'gdp_per_capita_future' AS product, model, scenario, region,
           unnest(['gdp_per_cap', 'population']) AS measure, unnest([gdp_per_cap, population]) AS value
    FROM (${gdp_per_capita_future})
    UNION ALL
    SELECT 'transport_electricity_future', model, scenario, region, 'trp_ele_ev', trp_ele_ev
    FROM (${transport_electricity_future})
    UNION ALL
    SELECT 'renewable_capacity', model, scenario, region,
           if(variable = 'Capacity|Electricity|Wind' AND list_name IS NOT NULL, variable || '|Onshore', variable), value
    FROM (${renewable_capacity}) LEFT JOIN (FROM derived WHERE list_name = 'wind') USING (model, scenario)
    UNION ALL
    SELECT 'electricity_supply_yearly', model, scenario, region, variable, value
    FROM (${electricity_supply_yearly})
    UNION ALL
    SELECT 'co2_emissions_yearly', model, scenario, region, scope, value
    FROM (${co2_emissions_yearly})
    UNION ALL
    SELECT 'abatement_growth_shares', model, scenario, region, technology || '_share', share
    FROM (${growth_shares_since_2020})
)
SELECT product, model, scenario, region, measure, count(*) AS row_count,
       coalesce(sum(value) FILTER (isfinite(value)), 0) AS total
FROM measures
GROUP BY ALL
