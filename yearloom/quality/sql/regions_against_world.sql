WITH years AS (
    SELECT model, scenario, variable, year,
           max(value) FILTER (scale = 'world' AND region = 'World') AS world,
           sum(value) FILTER (scale = 'r10') AS total,
           count(*) FILTER (scale = 'r10' AND region IN (SELECT region FROM region_list)) AS listed
    FROM (${largest_values})
    WHERE NOT starts_with(variable, 'Price|')
    GROUP BY ALL
)
SELECT model, scenario, variable, count(*) AS years_checked,
       count(*) FILTER (abs(total - world) > 1e-9 + 0.05 * abs(world)) AS years_off,
       min(total / world) AS min_ratio, max(total / world) AS max_ratio
FROM years
WHERE world <> 0 AND listed = (SELECT count(*) FROM region_list)
GROUP BY ALL
