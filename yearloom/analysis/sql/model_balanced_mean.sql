WITH points AS (
    SELECT c.category, variable, unit, year, model, scenario, max(value) AS value
    FROM observations JOIN run_categories AS c USING (model, scenario)
    WHERE scale = 'world' AND region = 'World' AND c.category SIMILAR TO 'C[1-8]'
    GROUP BY ALL
), weighted AS (
    SELECT *, avg(value) OVER w AS model_mean, 1 / count(*) OVER w AS weight
    FROM points
    WINDOW w AS (PARTITION BY category, variable, unit, year, model)
)
SELECT category, variable, unit, year, count(*) AS runs, count(DISTINCT model) AS models,
       avg(value) AS plain_mean, sum(value * weight) / count(DISTINCT model) AS balanced_mean,
       min(model_mean) AS min_model_mean, max(model_mean) AS max_model_mean
FROM weighted
GROUP BY ALL
