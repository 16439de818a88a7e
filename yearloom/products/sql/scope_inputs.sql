SELECT * FROM (${product_scope})
JOIN (VALUES
    ('total', 'Emissions|CO2'),
    ('ele', 'Emissions|CO2|Energy|Supply|Electricity'),
    ('trp', 'Emissions|CO2|Energy|Demand|Transportation'),
    ('ccs_ele', 'Carbon Sequestration|CCS|Fossil|Energy|Supply|Electricity'),
    ('beccs_ele', 'Carbon Sequestration|CCS|Biomass|Energy|Supply|Electricity'),
    ('beccs_energy_supply', 'Carbon Sequestration|CCS|Biomass|Energy|Supply'),
    ('dac', 'Carbon Sequestration|Direct Air Capture')
) AS scope_names (scope, variable) USING (variable)
