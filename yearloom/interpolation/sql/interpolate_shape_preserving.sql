WITH points AS (
    SELECT struct_pack(model, scenario, region, variable) AS series, year AS x0, max(value) AS y0
    FROM (${supply_inputs})
    GROUP BY ALL
), sides AS (
    SELECT *, x0 - lag(x0) OVER w AS a, lead(x0) OVER w - x0 AS b, lead(y0) OVER w AS y1,
           (y0 - lag(y0) OVER w) / a AS before, (y1 - y0) / b AS after,
           CASE WHEN before IS NULL OR after IS NULL THEN coalesce(before, after)
                WHEN before * after <= 0 THEN 0
                ELSE 3 * (a + b) / ((a + 2 * b) / before + (2 * a + b) / after) END AS d0
    FROM points
    WINDOW w AS (PARTITION BY series ORDER BY x0)
), years AS (
    SELECT *, (year - x0) / b AS t
    FROM (SELECT *, unnest(range(x0, x0 + coalesce(b, 1)))::INTEGER AS year
          FROM (SELECT *, lead(d0) OVER (PARTITION BY series ORDER BY x0) AS d1 FROM sides))
)
SELECT unnest(series), year,
       if(year = x0, y0, y0 + (y1 - y0) * t * t * (3 - 2 * t) + b * t * (1 - t) * (d0 * (1 - t) - d1 * t)) AS value
FROM years
