WITH RECURSIVE reported AS (
    SELECT struct_pack(scale, model, scenario, region) AS place, year, variable, value
    FROM (${largest_values})
    WHERE split_part(variable, '|', 1) IN ('Capacity', 'Secondary Energy', 'Carbon Sequestration')
), climbed AS (
    SELECT place, year, variable, NULL::VARCHAR AS child, value FROM reported
    UNION ALL
    SELECT up.*
    FROM (SELECT place, year, regexp_extract(c.variable, '(.*)[|]', 1) AS variable, c.variable AS child, value
          FROM climbed AS c
          WHERE contains(c.variable, '|')) AS up
    ANTI JOIN reported USING (place, year, variable)
), filled AS (
    SELECT place, variable, year, sum(value) AS value, count(DISTINCT child) AS children
    FROM climbed
    WHERE child IS NOT NULL
    GROUP BY ALL
)
SELECT unnest(place), variable, year, value, children FROM filled
