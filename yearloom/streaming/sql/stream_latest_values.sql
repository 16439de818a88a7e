WITH counts AS (
    SELECT scale, model, scenario, region, variable, year, count(DISTINCT submission_id) AS times_sent
    FROM (${submitted_cells})
    GROUP BY ALL
)
SELECT scale, model, scenario, region, variable, year, value, unit, submission_id, submitted_at, times_sent
FROM (${latest_cells}) JOIN counts USING (scale, model, scenario, region, variable, year)
