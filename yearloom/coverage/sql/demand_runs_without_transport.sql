SELECT model, scenario FROM element_demand
EXCEPT
${transport_product_runs}
