SELECT scale, model, scenario, region, variable, unit,
       max(value) FILTER (year = 1995) AS y1995,
       max(value) FILTER (year = 2000) AS y2000,
       max(value) FILTER (year = 2005) AS y2005,
       max(value) FILTER (year = 2010) AS y2010,
       max(value) FILTER (year = 2015) AS y2015,
       max(value) FILTER (year = 2020) AS y2020,
       max(value) FILTER (year = 2025) AS y2025,
       max(value) FILTER (year = 2030) AS y2030,
       max(value) FILTER (year = 2035) AS y2035,
       max(value) FILTER (year = 2040) AS y2040,
       max(value) FILTER (year = 2045) AS y2045,
       max(value) FILTER (year = 2050) AS y2050,
       max(value) FILTER (year = 2055) AS y2055,
       max(value) FILTER (year = 2060) AS y2060,
       max(value) FILTER (year = 2065) AS y2065,
       max(value) FILTER (year = 2070) AS y2070,
       max(value) FILTER (year = 2075) AS y2075,
       max(value) FILTER (year = 2080) AS y2080,
       max(value) FILTER (year = 2085) AS y2085,
       max(value) FILTER (year = 2090) AS y2090,
       max(value) FILTER (year = 2095) AS y2095,
       max(value) FILTER (year = 2100) AS y2100,
       count(DISTINCT year) FILTER (NOT list_contains(generate_series(1995, 2100, 5), year)) AS other_years
FROM observations
GROUP BY ALL
