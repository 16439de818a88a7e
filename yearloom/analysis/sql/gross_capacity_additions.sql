WITH RECURSIVE segments AS (
    SELECT struct_pack(model, scenario, region, variable) AS series, year AS x0, max(value) AS y0,
           lead(year) OVER w AS x1, lead(max(value)) OVER w AS y1
    FROM (${renewable_capacity})
    GROUP BY model, scenario, region, variable, year
    WINDOW w AS (PARTITION BY model, scenario, region, variable ORDER BY year)
), yearly AS (
    SELECT series, year, if(year = x0, y0, y0 + (year - x0) * ((y1 - y0) / (x1 - x0))) AS capacity
    FROM (SELECT *, unnest(range(x0, coalesce(x1, x0 + 1)))::INTEGER AS year FROM segments)
), built AS (
    -- additions holds what was added in this year and each one before, the latest first.
    SELECT series, min(year) - 1 AS year, NULL::DOUBLE AS capacity, []::DOUBLE[] AS additions
    FROM yearly
    GROUP BY series
    UNION ALL
    SELECT series, year, capacity, list_prepend(if(shortfall < 1e-9, 0, shortfall), additions)
    FROM (SELECT y.*, additions, y.capacity - coalesce(list_sum(additions[1:24]), 0) AS shortfall
          FROM built AS b JOIN yearly AS y ON y.series = b.series AND y.year = b.year + 1)
)
SELECT unnest(series), year, capacity, additions[1] AS added, coalesce(additions[26], 0) AS retired
FROM built
WHERE capacity IS NOT NULL
