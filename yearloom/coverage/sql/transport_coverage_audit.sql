WITH wanted (variable) AS (VALUES
    ('Final Energy|Transportation|Passenger|Electricity'),
    ('Final Energy|Transportation|Freight|Electricity'),
    ('Final Energy|Transportation|Rail'),
    ('Final Energy|Transportation|Road|Passenger'),
    ('Final Energy|Transportation|Road|Freight'),
    ('Final Energy|Transportation|Road|Freight|Electric'),
    ('Energy Service|Transportation|Road'),
    ('Transport|Stock|Road')
), reporters AS (
    SELECT DISTINCT model, scenario, variable FROM observations
    WHERE scale = 'r10' AND (category IN ('C1', 'C2', 'C3', 'C4') OR variable = 'Transport|Stock|Road')
), product AS (
    SELECT *, true AS in_product FROM (${transport_product_runs})
)
SELECT variable, count(model) AS runs, count(DISTINCT model) AS models, count(in_product) AS product_runs_with,
       (SELECT count(*) FROM product) - count(in_product) AS product_runs_without
FROM wanted LEFT JOIN reporters USING (variable) LEFT JOIN product USING (model, scenario)
GROUP BY variable
