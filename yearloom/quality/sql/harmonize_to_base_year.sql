WITH points AS (
    SELECT * FROM (${largest_values}) WHERE variable = 'Emissions|CO2' AND year >= 2020
), shifts AS (
    SELECT scale, model, scenario, region, median(value) OVER (PARTITION BY scale, region) - value AS shift
    FROM points
    WHERE year = 2020
)
SELECT scale, model, scenario, region, year, value, value + greatest(2050 - year, 0) / 30 * shift AS harmonized
FROM points JOIN shifts USING (scale, model, scenario, region)
