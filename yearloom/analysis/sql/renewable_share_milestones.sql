WITH shares AS (
    SELECT model, scenario, region, year,
           max(value) FILTER (variable = 'Secondary Energy|Electricity') AS total,
           (max(value) FILTER (variable LIKE '%|Solar') + max(value) FILTER (variable LIKE '%|Wind')) / total AS share
    FROM (${electricity_supply_yearly})
    GROUP BY model, scenario, region, year
)
SELECT model, scenario, region,
       min(year) FILTER (share >= 0.25 - 1e-9) AS year_25,
       min(year) FILTER (share >= 0.5 - 1e-9) AS year_50,
       max(year) AS last_year,
       arg_max(share, year) AS last_share
FROM shares
WHERE total > 1e-9 AND share IS NOT NULL
GROUP BY ALL
