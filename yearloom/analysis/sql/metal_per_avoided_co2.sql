WITH demand_points AS (
    SELECT model, scenario, region, subdim, element, year, max(value) AS value
    FROM element_demand
    WHERE COLUMNS(*) IS NOT NULL AND dim = 'demand' AND subdim IN ('ev', 'pv', 'wind') AND model <> 'historical'
    GROUP BY ALL
), demand_lines AS (
    SELECT *, coalesce((lead(value) OVER w - value) / (lead(year) OVER w - year), 0) AS slope,
           coalesce(lead(year) OVER w - year, 1) AS length
    FROM demand_points
    WINDOW w AS (PARTITION BY model, scenario, region, subdim, element ORDER BY year)
), yearly_demand AS (
    SELECT model, scenario, region, subdim, element, year + step AS year, value + slope * step AS demand
    FROM (SELECT *, unnest(range(length)) AS step FROM demand_lines)
), credited AS (
    SELECT yearly_demand.*,
           saving * CASE subdim WHEN 'ev' THEN 1 WHEN 'pv' THEN pv_share ELSE onshore_share + offshore_share END
               AS credit
    FROM yearly_demand
    JOIN (${yearly_savings}) USING (model, scenario, region, year)
    LEFT JOIN (${abatement_growth_shares}) USING (model, scenario, region, year)
    WHERE sector = if(subdim = 'ev', 'trp', 'ele')
)
SELECT model, scenario, region, subdim, element, count(*) AS years, sum(demand) AS demand_kt,
       sum(credit) AS avoided_mt, if(sum(credit) > 1e-6, sum(demand) / sum(credit), NULL) AS kt_per_mt
FROM credited
WHERE credit IS NOT NULL
GROUP BY ALL
