SELECT category, model, scenario, region, year, vehicle,
       trp_ele_ev * 1e12 / 3.6 / vehicle AS kwh_per_vehicle, gdp_per_cap,
       1000 * vehicle / population AS vehicles_per_1000
FROM (${transport_electricity_future})
JOIN (SELECT DISTINCT model, scenario, region, year, vehicle FROM vehicle_stock WHERE vehicle > 0)
    USING (model, scenario, region, year)
LEFT JOIN (SELECT * FROM (${gdp_per_capita_future}) WHERE population <> 0) USING (model, scenario, region, year)
