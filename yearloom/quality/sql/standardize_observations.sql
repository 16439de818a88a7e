SELECT scale, category, model, scenario, region, coalesce(usual_name, variable) AS variable,
       coalesce(usual_unit, unit) AS unit, year, value / coalesce(per_usual, 1) AS value
FROM observations
LEFT JOIN (${variable_name_variants}) USING (model, variable)
LEFT JOIN (VALUES
    ('EJ/a', 'EJ/yr', 1),
    ('PJ/yr', 'EJ/yr', 1000),
    ('MW', 'GW', 1000),
    ('kt CO2/yr', 'Mt CO2/yr', 1000)
) AS conversions (unit, usual_unit, per_usual) USING (unit)
