WITH RECURSIVE profiles AS (
    SELECT struct_pack(model, scenario) AS run, variable, list(value ORDER BY year) AS profile
    FROM (${largest_values})
    WHERE scale = 'world' AND region = 'World' AND variable IN ('Population', 'GDP|MER')
      AND list_contains(generate_series(2020, 2100, 10), year)
    GROUP BY ALL
    HAVING count(*) = 9
), reachable AS (
    SELECT run, run AS other FROM profiles
    UNION
    SELECT r.run, there.run
    FROM reachable AS r
    JOIN profiles AS here ON here.run = r.other
    JOIN profiles AS there ON there.variable = here.variable AND there.profile = here.profile
)
SELECT run.model, run.scenario, min(other).model AS group_model, min(other).scenario AS group_scenario,
       count(*) AS group_size
FROM reachable
GROUP BY run
