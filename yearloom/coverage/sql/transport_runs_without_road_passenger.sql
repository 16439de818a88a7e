${transport_product_runs}
EXCEPT
SELECT model, scenario FROM (${product_scope}) WHERE variable = 'Final Energy|Transportation|Road|Passenger'
