WITH paired AS (
    SELECT model, scenario, region, scope, year, e.value AS emission, s.value AS activity
    FROM (${co2_scopes_yearly}) AS e
    JOIN (${electricity_supply_yearly}) AS s USING (model, scenario, region, year)
    WHERE scope = 'ele' AND variable = 'Secondary Energy|Electricity'
)
SELECT model, scenario, region, year, emission AS co2, activity AS supply, intensity, peak_intensity, peak_year
FROM (${peak_intensities})
