WITH sent_by_then AS (
    SELECT * FROM submissions WHERE submitted_at <= TIMESTAMP '2024-02-15 00:00:00'
), versions AS (
    SELECT scale, model, scenario, region, variable, year, max(version) AS version
    FROM (WITH submissions AS (SELECT * FROM sent_by_then) SELECT * FROM (${submitted_value_history}))
    GROUP BY ALL
)
SELECT merged.*, version
FROM (WITH submissions AS (SELECT * FROM sent_by_then) SELECT * FROM (${upsert_submissions})) AS merged
LEFT JOIN versions USING (scale, model, scenario, region, variable, year)
