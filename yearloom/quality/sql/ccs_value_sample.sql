SELECT (row_number() OVER (
           ORDER BY model, scenario, region, year, value, unit NULLS FIRST, category NULLS FIRST))::INTEGER AS position,
       category, model, scenario, region, variable, unit, year, value
FROM observations
WHERE scale = 'r10' AND variable = 'Carbon Sequestration|CCS|Fossil|Energy|Supply|Electricity'
QUALIFY position <= 100
