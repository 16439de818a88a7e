-- The observations that the data products draw on, without the excluded runs.
SELECT * FROM (${product_scope}) AS o
WHERE NOT EXISTS (
    SELECT 1 FROM run_lists AS l
    WHERE l.list_name = 'exclude' AND l.model = o.model AND l.scenario = o.scenario)
