WITH gaps AS (
    SELECT model, scenario, unnest(['solar', 'wind']) AS source, unnest([solar, wind]) AS total,
           unnest([pv + csp - solar, onshore + offshore - wind]) AS gap
    FROM (${abatement_growth_shares})
)
SELECT model, scenario, source, count(*) AS cases,
       count(*) FILTER (gap > 1e-9 + 0.01 * total) AS above,
       count(*) FILTER (-gap > 1e-9 + 0.01 * total) AS below,
       max(abs(gap)) AS max_gap
FROM gaps
GROUP BY ALL
HAVING above + below > 0
