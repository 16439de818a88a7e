WITH knots AS (
    SELECT struct_pack(model, scenario, region, variable) AS series, 'natural' AS ends, year, max(value) AS value
    FROM (${product_scope})
    WHERE starts_with(variable, 'Capacity|Electricity|')
    GROUP BY ALL
), reported AS (
    SELECT series, list(year) AS years FROM knots GROUP BY series
), wanted AS (
    SELECT series, unnest(generate_series(2005, 2100))::INTEGER AS year FROM reported
)
SELECT unnest(series), year, if(year < list_min(years) OR between_zeros, 0, greatest(value, 0)) AS value,
       CASE WHEN year < list_min(years) THEN 'padded'
            WHEN year > list_max(years) THEN 'extrapolated'
            WHEN list_contains(years, year) THEN 'reported'
            ELSE 'interpolated' END AS kind
FROM (${spline_values}) JOIN reported USING (series)
