"""Key columns, categories and variable names used by the scenario database.

A *run* is one scenario computed by one model. A *run-region* is a run in one region. A *series* is one
variable of a run-region at one spatial scale, and its *points* are its (year, value) pairs.
"""

RUN_KEY = ["model", "scenario"]
RUN_REGION_KEY = [*RUN_KEY, "region"]
RUN_REGION_YEAR_KEY = [*RUN_REGION_KEY, "year"]
REGIONAL_SERIES_KEY = [*RUN_REGION_KEY, "variable"]
SERIES_KEY = ["scale", *REGIONAL_SERIES_KEY]
OBSERVATION_KEY = [*SERIES_KEY, "year"]

# Spatial scales: ten, five or six regions, or the world as one region.
SCALES = ("r10", "r5", "r6", "world")
REGIONAL_SCALE = "r10"
COARSE_SCALES = ("r5", "r6", "world")
WORLD_SCALE = "world"
WORLD = "World"
REST_OF_WORLD = "R10ROWO"

# Warming categories, from lowest to highest warming. The data products cover the first four.
RATED_CATEGORIES = ("C1", "C2", "C3", "C4", "C5", "C6", "C7", "C8")
PRODUCT_CATEGORIES = ("C1", "C2", "C3", "C4")

# Run lists: missing regions (exclude), GDP and population filled from the family (fill), wind treated as onshore (wind).
RUN_LISTS = ("exclude", "fill", "wind")

# Years used to compare whole pathways. Nearly every model reports them.
PATHWAY_YEARS = range(2020, 2101, 10)

# Variable names as reported by the models. The dictionaries map the short names used in products to these names.
GDP = "GDP|MER"
POPULATION = "Population"
FINAL_ENERGY = "Final Energy"
PRICE_PREFIX = "Price|"

ELECTRICITY = "Secondary Energy|Electricity"
SUPPLY_VARIABLES = {
    "ele": "Secondary Energy|Electricity",
    "solar": "Secondary Energy|Electricity|Solar",
    "pv": "Secondary Energy|Electricity|Solar|PV",
    "csp": "Secondary Energy|Electricity|Solar|CSP",
    "wind": "Secondary Energy|Electricity|Wind",
    "onshore": "Secondary Energy|Electricity|Wind|Onshore",
    "offshore": "Secondary Energy|Electricity|Wind|Offshore",
}

CAPACITY_PREFIX = "Capacity|Electricity|"
CAPACITY_VARIABLES = {
    "pv": "Capacity|Electricity|Solar|PV",
    "csp": "Capacity|Electricity|Solar|CSP",
    "wind": "Capacity|Electricity|Wind",
    "onshore": "Capacity|Electricity|Wind|Onshore",
    "offshore": "Capacity|Electricity|Wind|Offshore",
}

CO2 = "Emissions|CO2"
CO2_UNIT = "Mt CO2/yr"
EMISSION_SCOPES = {
    "total": "Emissions|CO2",
    "ele": "Emissions|CO2|Energy|Supply|Electricity",
    "trp": "Emissions|CO2|Energy|Demand|Transportation",
}

CAPTURE_PREFIX = "Carbon Sequestration|"
CAPTURE_SCOPES = {
    "ccs_ele": "Carbon Sequestration|CCS|Fossil|Energy|Supply|Electricity",
    "beccs_ele": "Carbon Sequestration|CCS|Biomass|Energy|Supply|Electricity",
    "beccs_energy_supply": "Carbon Sequestration|CCS|Biomass|Energy|Supply",
    "dac": "Carbon Sequestration|Direct Air Capture",
}
SCOPES = EMISSION_SCOPES | CAPTURE_SCOPES

TRANSPORT_VARIABLES = {
    "electricity": "Final Energy|Transportation|Electricity",
    "passenger_electricity": "Final Energy|Transportation|Passenger|Electricity",
    "freight_electricity": "Final Energy|Transportation|Freight|Electricity",
    "rail": "Final Energy|Transportation|Rail",
    "road_passenger": "Final Energy|Transportation|Road|Passenger",
    "road_freight": "Final Energy|Transportation|Road|Freight",
    "road_freight_electric": "Final Energy|Transportation|Road|Freight|Electric",
    "road_service": "Energy Service|Transportation|Road",
    "road_stock": "Transport|Stock|Road",
}
