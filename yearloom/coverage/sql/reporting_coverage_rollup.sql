SELECT (3 - grouping(scale) - grouping(topic) - grouping(category))::INTEGER AS depth, scale, topic, category,
       count(*) AS row_count,
       count(DISTINCT model) AS models,
       count(DISTINCT (model, scenario)) AS runs,
       count(DISTINCT (scale, model, scenario, region, variable)) AS series,
       min(year) AS first_year,
       max(year) AS last_year
FROM (SELECT *, split_part(variable, '|', 1) AS topic FROM observations)
GROUP BY ROLLUP (scale, topic, category)
