SELECT model, scenario FROM (${supply_inputs})
INTERSECT
SELECT model, scenario FROM element_demand WHERE subdim = 'total' AND model <> 'historical'
