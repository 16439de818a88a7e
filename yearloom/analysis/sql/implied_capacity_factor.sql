WITH points AS (
    SELECT model, scenario, region, year, technology,
           max(value) FILTER (variable = 'Capacity|Electricity|' || technology) AS capacity,
           max(value) FILTER (variable = 'Secondary Energy|Electricity|' || technology) AS supply
    FROM (SELECT *, unnest(['Solar|PV', 'Solar|CSP', 'Wind', 'Wind|Onshore', 'Wind|Offshore']) AS technology
          FROM (${product_scope}))
    GROUP BY ALL
    HAVING capacity > 0 AND supply IS NOT NULL
)
SELECT model, region, technology, count(*) AS points,
       sum(supply) / (sum(capacity) * 0.031536) AS weighted_factor,
       min(supply / (capacity * 0.031536)) AS min_factor,
       max(supply / (capacity * 0.031536)) AS max_factor
FROM points
GROUP BY ALL
