WITH units AS (
    SELECT variable, unit, count(*) AS row_count, count(DISTINCT (model, scenario)) AS runs
    FROM observations
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER w AS share,
       row_number() OVER (w ORDER BY row_count DESC, unit NULLS LAST) = 1 AS usual
FROM units
WINDOW w AS (PARTITION BY variable)
QUALIFY count(*) OVER w > 1
