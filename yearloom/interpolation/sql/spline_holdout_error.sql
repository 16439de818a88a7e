WITH points AS (
    SELECT dense_rank() OVER (ORDER BY scale, model, scenario, region, variable) AS id, variable, year, value
    FROM (${largest_values})
), decades AS (
    SELECT id, year AS x0, value AS y0, lead(year) OVER (w ORDER BY year) AS x1,
           lead(value) OVER (w ORDER BY year) AS y1, max(abs(value)) OVER w AS magnitude
    FROM points
    WHERE year % 10 = 0
    WINDOW w AS (PARTITION BY id)
    QUALIFY count(*) OVER w >= 4 AND magnitude > 0
), tests AS (
    SELECT id, variable, year, value AS truth, magnitude, y0 + (y1 - y0) * (year - x0) / (x1 - x0) AS on_line,
           unnest(['natural', 'not_a_knot', 'linear']) AS method
    FROM points JOIN decades USING (id)
    WHERE year > x0 AND year < x1
), knots AS (
    SELECT struct_pack(id, method) AS series, method AS ends, x0 AS year, y0 AS value
    FROM (SELECT *, unnest(['natural', 'not_a_knot']) AS method FROM decades)
), wanted AS (
    SELECT struct_pack(id, method) AS series, year FROM tests
), errors AS (
    SELECT variable, method, abs(if(method = 'linear', on_line, value) - truth) / magnitude AS error
    FROM tests LEFT JOIN (SELECT unnest(series), year, value FROM (${spline_values})) USING (id, method, year)
)
SELECT variable, method, count(*) AS test_points, avg(if(error < 1e-9, 0, error)) AS mean_error,
       max(if(error < 1e-9, 0, error)) AS max_error
FROM errors
GROUP BY ALL
