WITH spellings AS (
    SELECT variable, first(variable) OVER (
               PARTITION BY translate(trim(variable, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               ORDER BY count(*) DESC, variable) AS usual_name
    FROM observations
    GROUP BY variable
)
SELECT model, variable, usual_name, count(*) AS row_count, count(DISTINCT scenario) AS scenarios
FROM observations JOIN spellings USING (variable)
WHERE variable <> usual_name
GROUP BY ALL
