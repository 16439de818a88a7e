SELECT category, scale, region, variable, year, count(*) AS runs,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95
FROM (${largest_values}) JOIN run_categories USING (model, scenario)
WHERE category SIMILAR TO 'C[1-8]'
GROUP BY ALL
