WITH segments AS (
    SELECT scale, model, scenario, region, year AS x0, value AS y0,
           lead(year) OVER w AS x1, lead(value) OVER w AS y1
    FROM (${largest_values})
    WHERE variable = 'Emissions|CO2'
    WINDOW w AS (PARTITION BY scale, model, scenario, region ORDER BY year)
), clipped AS (
    SELECT *, greatest(x0, 2020) AS a, least(x1, 2100) AS b, (y1 - y0) / (x1 - x0) AS slope FROM segments
)
SELECT scale, model, scenario, region, first(x0 ORDER BY y0 DESC, x0) AS peak_year, max(y0) AS peak_value,
       min(x0 - y0 / slope) FILTER (y0 > 0 AND y1 <= 0) AS net_zero_year,
       CASE WHEN min(x0) <= 2020 AND max(x0) >= 2100
            THEN sum((2 * y0 + slope * (a + b - 2 * x0)) / 2 * (b - a)) FILTER (b > a) / 1000 END AS budget_gt
FROM clipped
GROUP BY ALL
