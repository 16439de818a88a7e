-- The first unit that inputs names, in the order of its keys.
SELECT unit FROM inputs WHERE unit IS NOT NULL ORDER BY model, scenario, region, year, variable, unit LIMIT 1
