SELECT scale, category, model, scenario, region, variable, unit, year, value
FROM (${submitted_cells}) LEFT JOIN run_categories USING (model, scenario)
