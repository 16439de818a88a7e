WITH RECURSIVE walks AS (
    SELECT model, target_scenario, source_scenario AS reached, [target_scenario] AS visited FROM run_corrections
    UNION ALL
    SELECT w.model, w.target_scenario, c.source_scenario, list_append(w.visited, w.reached)
    FROM walks AS w JOIN run_corrections AS c ON c.model = w.model AND c.target_scenario = w.reached
    WHERE NOT list_contains(w.visited, w.reached)
), ended AS (
    SELECT w.* FROM walks AS w
    ANTI JOIN run_corrections AS c ON c.model = w.model AND c.target_scenario = w.reached
)
SELECT model, target_scenario, reached AS final_source, len(visited)::INTEGER AS hops, reached IS NULL AS in_loop
FROM run_corrections LEFT JOIN ended USING (model, target_scenario)
