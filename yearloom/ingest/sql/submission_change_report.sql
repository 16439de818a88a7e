WITH counts AS (
    SELECT model, scenario,
           count(*) FILTER (o.value IS NULL) AS added,
           count(*) FILTER (n.value <> o.value) AS changed,
           count(*) FILTER (n.value = o.value) AS unchanged,
           max(abs(n.value - o.value) / nullif(abs(o.value), 0)) AS max_relative_change
    FROM (${latest_cells}) AS n
    LEFT JOIN (${largest_values}) AS o USING (scale, model, scenario, region, variable, year)
    GROUP BY ALL
)
SELECT model, scenario,
       NOT EXISTS (SELECT 1 FROM observations AS o WHERE o.model = c.model AND o.scenario = c.scenario) AS new_run,
       added, changed, unchanged, max_relative_change
FROM counts AS c
