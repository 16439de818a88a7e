WITH technologies AS (
    SELECT model, scenario, region, year,
           unnest(['pv', 'csp', 'onshore', 'offshore']) AS technology,
           unnest([pv, csp, onshore, offshore]) AS supply
    FROM (${abatement_growth_shares})
    WHERE year >= 2020
), since_base AS (
    SELECT t.*, b.supply AS base, if(t.supply - b.supply < 1e-9, 0, t.supply - b.supply) AS growth
    FROM technologies AS t JOIN technologies AS b USING (model, scenario, region, technology)
    WHERE b.year = 2020
)
SELECT *, if(sum(growth) OVER w = 0, 0, growth / sum(growth) OVER w) AS share
FROM since_base
WINDOW w AS (PARTITION BY model, scenario, region, year)
