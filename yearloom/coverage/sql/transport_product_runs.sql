SELECT DISTINCT model, scenario FROM (${transport_electricity_future})
