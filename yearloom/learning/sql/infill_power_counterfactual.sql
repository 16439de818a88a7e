WITH years AS MATERIALIZED (
    SELECT *, CASE WHEN count(co2) OVER place = 0 THEN 'co2'
                   WHEN count(supply) OVER place = 0 THEN 'supply'
                   ELSE 'none' END AS filled
    FROM (SELECT model, scenario, region, year, value AS co2 FROM (${co2_scopes_yearly}) WHERE scope = 'ele')
    FULL JOIN (
        SELECT model, scenario, region, year, value AS supply
        FROM (${electricity_supply_yearly}) WHERE variable = 'Secondary Energy|Electricity'
    ) USING (model, scenario, region, year)
    LEFT JOIN (SELECT DISTINCT * FROM run_families) USING (model, scenario)
    WINDOW place AS (PARTITION BY model, scenario, region)
), means AS (
    SELECT ssp, region, year, avg(co2) AS mean_co2, count(co2) AS co2_donors,
           avg(supply) AS mean_supply, count(supply) AS supply_donors
    FROM years
    GROUP BY ALL
), paired AS (
    SELECT model, scenario, region, 'ele' AS scope, year, filled,
           if(filled = 'co2', mean_co2, co2) AS emission, if(filled = 'supply', mean_supply, supply) AS activity,
           CASE filled WHEN 'co2' THEN co2_donors WHEN 'supply' THEN supply_donors END AS donors
    FROM years LEFT JOIN means USING (ssp, region, year)
    WHERE emission IS NOT NULL AND activity IS NOT NULL
)
SELECT model, scenario, region, year, emission AS co2, activity AS supply, filled, donors,
       activity * CASE WHEN year >= peak_year THEN peak_intensity + 0.1 ELSE intensity END AS bau
FROM (${peak_intensities})
