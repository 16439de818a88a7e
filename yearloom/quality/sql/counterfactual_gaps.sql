WITH emissions AS (
    ${co2_emissions_yearly}
), counterfactuals AS (
    SELECT model, scenario, region, scope[:3] AS scope, year, value AS bau FROM emissions WHERE suffix(scope, '_bau')
)
SELECT model, scenario, region, scope AS sector, count(*) AS years,
       count(*) FILTER (bau IS NULL) AS without_activity, count(*) FILTER (NOT isfinite(bau)) AS not_finite
FROM emissions LEFT JOIN counterfactuals USING (model, scenario, region, scope, year)
WHERE scope IN ('ele', 'trp') AND value IS NOT NULL
GROUP BY ALL
HAVING without_activity + not_finite > 0
