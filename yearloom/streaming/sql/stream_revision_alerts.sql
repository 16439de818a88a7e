WITH comparisons AS (
    SELECT DISTINCT submission_id, scale, model, scenario, region, variable, year,
           abs(n.value - o.value) AS change, abs(n.value - o.value) > 1e-9 + 0.1 * abs(o.value) AS is_revised
    FROM (${submitted_cells}) AS n
    JOIN (${largest_values}) AS o USING (scale, model, scenario, region, variable, year)
)
SELECT submission_id, scale, model, scenario, region, variable, count(*) AS compared,
       count(*) FILTER (is_revised) AS revised, min(year) FILTER (is_revised) AS first_year,
       max(change) FILTER (is_revised) AS max_change
FROM comparisons
GROUP BY ALL
HAVING bool_or(is_revised)
