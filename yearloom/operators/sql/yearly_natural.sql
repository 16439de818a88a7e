-- Every year of points(series, year, value) on its natural spline, which is 0 between two zero points.
WITH knots AS (
    SELECT series, 'natural' AS ends, year, value FROM points
), wanted AS (
    SELECT series, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM points GROUP BY series
)
SELECT series, year, CASE WHEN between_zeros THEN 0 ELSE value END AS value FROM (${spline_values})
