SELECT 'gdp_per_capita_future' AS product, count(*) AS row_count, count(DISTINCT (model, scenario)) AS runs,
       min(year) AS first_year, max(year) AS last_year
FROM (${gdp_per_capita_future})
UNION ALL
SELECT 'transport_electricity_future', count(*), count(DISTINCT (model, scenario)), min(year), max(year)
FROM (${transport_electricity_future})
UNION ALL
SELECT 'renewable_capacity', count(*), count(DISTINCT (model, scenario)), min(year), max(year)
FROM (${renewable_capacity})
UNION ALL
SELECT 'electricity_supply_yearly', count(*), count(DISTINCT (model, scenario)), min(year), max(year)
FROM (${electricity_supply_yearly})
UNION ALL
SELECT 'co2_emissions_yearly', count(*), count(DISTINCT (model, scenario)), min(year), max(year)
FROM (${co2_emissions_yearly})
UNION ALL
SELECT 'abatement_growth_shares', count(*), count(DISTINCT (model, scenario)), min(year), max(year)
FROM (${abatement_growth_shares})
