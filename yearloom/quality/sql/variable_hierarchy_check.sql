WITH points AS (
    ${largest_values}
), child_sums AS (
    SELECT scale, model, scenario, region, regexp_extract(variable, '(.*)[|]', 1) AS variable, year,
           sum(value) AS children
    FROM points
    WHERE contains(variable, '|')
    GROUP BY ALL
)
SELECT model, variable AS parent, count(*) AS cases,
       count(*) FILTER (children - value > 1e-9 + 0.01 * abs(value)) AS above,
       count(*) FILTER (value - children > 1e-9 + 0.01 * abs(value)) AS below
FROM points JOIN child_sums USING (scale, model, scenario, region, variable, year)
GROUP BY ALL
