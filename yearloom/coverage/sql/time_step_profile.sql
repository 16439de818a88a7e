WITH steps AS (
    SELECT *, if(count(*) OVER series = 1, 0, year - lag(year) OVER (series ORDER BY year)) AS step
    FROM (${largest_values})
    WINDOW series AS (PARTITION BY scale, model, scenario, region, variable)
)
SELECT model, step, count(*) FILTER (step > 0) AS intervals,
       count(DISTINCT (scale, scenario, region, variable)) AS series
FROM steps
WHERE step IS NOT NULL
GROUP BY model, step
