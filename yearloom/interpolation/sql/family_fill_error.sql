WITH points AS (
    SELECT ssp, model, scenario, region, variable, year, max(value) AS value
    FROM (${product_scope}) JOIN run_families USING (model, scenario)
    WHERE variable IN ('GDP|MER', 'Population') AND year >= 2005 AND ssp IS NOT NULL
    GROUP BY ALL
    HAVING max(value) > 0
), errors AS (
    SELECT ssp, region, variable, abs(avg(value) OVER others - value) / value AS error
    FROM points
    WINDOW others AS (PARTITION BY ssp, region, variable, year
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT ssp, region, variable, count(*) AS points, avg(if(error < 1e-9, 0, error)) AS mean_error,
       max(if(error < 1e-9, 0, error)) AS max_error
FROM errors
WHERE error IS NOT NULL
GROUP BY ALL
