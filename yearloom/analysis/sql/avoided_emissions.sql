SELECT model, scenario, region, sector, count(*) AS years, sum(actual) AS actual, sum(bau) AS bau,
       sum(saving) AS avoided, min(year) FILTER (saving > 0) AS first_saving_year
FROM (${yearly_savings})
GROUP BY ALL
