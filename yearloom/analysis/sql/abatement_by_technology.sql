WITH shares AS (
    SELECT model, scenario, region, year,
           unnest(['pv', 'csp', 'onshore', 'offshore']) AS technology,
           unnest([pv_share, csp_share, onshore_share, offshore_share]) AS share
    FROM (${abatement_growth_shares})
)
SELECT model, scenario, region, technology, count(*) AS years, sum(saving * share) AS abated
FROM (${yearly_savings}) JOIN shares USING (model, scenario, region, year)
WHERE sector = 'ele'
GROUP BY ALL
