SELECT o.category, model, scenario, region, o.unit, year, value, trp_ele_ev, pas_ele, fre_ele
FROM (${product_scope}) AS o
LEFT JOIN (${transport_electricity_future}) USING (model, scenario, region, year)
WHERE variable = 'Final Energy|Transportation|Road|Freight|Electric'
