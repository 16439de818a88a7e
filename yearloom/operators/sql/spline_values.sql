-- Cubic splines through knots(series, ends, year, value), evaluated at wanted(series, year).
-- ends is 'natural' or 'not_a_knot'. between_zeros marks years between two consecutive zero knots.
WITH RECURSIVE neighbours AS (
    SELECT series, ends, year, value,
           row_number() OVER w AS i,
           count(*) OVER (PARTITION BY series) AS n,
           (year - lag(year) OVER w)::DOUBLE AS a,
           (lead(year) OVER w - year)::DOUBLE AS b,
           value - lag(value) OVER w AS rise_a,
           lead(value) OVER w - value AS rise_b
    FROM knots
    WINDOW w AS (PARTITION BY series ORDER BY year)
), equations AS (
    SELECT series, i, n,
           CASE WHEN i = 2 THEN 0 WHEN ends = 'not_a_knot' AND i = n - 1 THEN a - b * b / a ELSE a END AS low,
           2 * (a + b) + CASE WHEN ends = 'natural' THEN 0
                              WHEN n = 3 THEN a + b
                              WHEN i = 2 THEN a * (a + b) / b
                              WHEN i = n - 1 THEN b * (a + b) / a
                              ELSE 0 END AS mid,
           CASE WHEN i = n - 1 THEN 0 WHEN ends = 'not_a_knot' AND i = 2 THEN b - a * a / b ELSE b END AS high,
           6 * (rise_b / b - rise_a / a) AS total
    FROM neighbours
    WHERE i > 1 AND i < n
), swept AS (
    SELECT series, i, n, high / mid AS ratio, total / mid AS rest FROM equations WHERE i = 2
    UNION ALL
    SELECT e.series, e.i, e.n,
           e.high / (e.mid - e.low * s.ratio), (e.total - e.low * s.rest) / (e.mid - e.low * s.ratio)
    FROM swept AS s JOIN equations AS e ON e.series = s.series AND e.i = s.i + 1
), solved AS (
    SELECT series, i, rest AS m FROM swept WHERE i = n - 1
    UNION ALL
    SELECT s.series, s.i, s.rest - s.ratio * x.m
    FROM solved AS x JOIN swept AS s ON s.series = x.series AND s.i = x.i - 1
), bent AS (
    SELECT series, year, value, i, n,
           CASE WHEN m IS NOT NULL THEN m
                WHEN ends = 'natural' OR n < 3 THEN 0
                WHEN n = 3 THEN max(m) OVER (PARTITION BY series)
                WHEN i = 1 THEN lead(m) OVER w + (lead(m) OVER w - lead(m, 2) OVER w) * b / lead(b) OVER w
                ELSE lag(m) OVER w + (lag(m) OVER w - lag(m, 2) OVER w) * a / lag(a) OVER w END AS bend
    FROM neighbours LEFT JOIN solved USING (series, i)
    WINDOW w AS (PARTITION BY series ORDER BY i)
), pieces AS (
    SELECT series, i, n, year AS x0, value AS y0, bend AS m0,
           lead(year) OVER w AS x1, lead(value) OVER w AS y1, lead(bend) OVER w AS m1
    FROM bent
    WINDOW w AS (PARTITION BY series ORDER BY i)
), located AS (
    SELECT *, (x1 - x0)::DOUBLE AS h, (year - x0)::DOUBLE AS gone, (x1 - year)::DOUBLE AS to_go
    FROM wanted JOIN pieces USING (series)
    WHERE n = 1 OR (i < n AND (year >= x0 OR i = 1) AND (year < x1 OR i = n - 1))
)
SELECT series, year,
       CASE WHEN n = 1 OR year = x0 THEN y0
            WHEN year = x1 THEN y1
            ELSE y0 + gone * ((y1 - y0) / h) - gone * to_go * (m0 * (h + to_go) + m1 * (h + gone)) / (6 * h)
       END AS value,
       coalesce(y0 = 0 AND y1 = 0 AND year BETWEEN x0 AND x1, false) AS between_zeros
FROM located
