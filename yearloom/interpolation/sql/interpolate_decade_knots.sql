WITH points AS (
    SELECT struct_pack(model, scenario, region, variable) AS series, year, max(value) AS value
    FROM (${product_scope})
    WHERE variable IN ('GDP|MER', 'Population')
    GROUP BY ALL
), knots AS (
    SELECT series, 'not_a_knot' AS ends, year, value FROM points WHERE year % 10 = 0
), wanted AS (
    SELECT series, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM points GROUP BY series
)
SELECT unnest(series), year, greatest(value, 0) AS value FROM (${spline_values})
