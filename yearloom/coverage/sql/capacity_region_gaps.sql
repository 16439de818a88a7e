WITH runs AS (
    SELECT model, scenario, list(DISTINCT region) AS covered FROM (${renewable_capacity}) GROUP BY ALL
), presence AS (
    SELECT model, scenario, region, list_contains(covered, region) AS present
    FROM (SELECT *, unnest((SELECT list(region) FROM region_list)) AS region FROM runs)
)
SELECT *, count(*) OVER w AS model_scenarios, count(*) FILTER (present) OVER w AS region_scenarios
FROM presence
WINDOW w AS (PARTITION BY model, region)
