WITH knots AS (
    SELECT struct_pack(model, scenario, region, variable) AS series, 'natural' AS ends, year, max(value) AS value
    FROM (${product_scope})
    WHERE starts_with(variable, 'Secondary Energy|Electricity')
    GROUP BY ALL
), gaps AS (
    SELECT series, year AS x0, value AS y0, lead(year) OVER (w ORDER BY year) AS x1,
           lead(value) OVER (w ORDER BY year) AS y1, count(*) OVER w AS points, max(abs(value)) OVER w AS magnitude
    FROM knots
    WINDOW w AS (PARTITION BY series)
), gap_years AS (
    SELECT *, unnest(range(x0 + 1, x1))::INTEGER AS year FROM gaps
), wanted AS (
    SELECT series, year FROM gap_years
), excesses AS (
    SELECT unnest(series), year, points, magnitude,
           greatest(least(y0, y1) - value, value - greatest(y0, y1)) AS excess
    FROM (${spline_values}) JOIN gap_years USING (series, year)
)
SELECT model, scenario, region, variable, points, count(*) AS overshoot_years, min(year) AS first_year,
       max(excess) AS max_excess
FROM excesses
WHERE excess > 1e-9 + 0.01 * magnitude
GROUP BY ALL
