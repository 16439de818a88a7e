WITH events AS (
    SELECT * FROM (${submitted_cells})
    QUALIFY row_number() OVER (
        PARTITION BY scale, model, scenario, region, variable, year, submitted_at ORDER BY submission_id DESC) = 1
), changes AS (
    SELECT * FROM events
    QUALIFY value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY scale, model, scenario, region, variable, year ORDER BY submitted_at)
)
SELECT scale, model, scenario, region, variable, year, (row_number() OVER w)::INTEGER AS version,
       value, submission_id, submitted_at AS valid_from, lead(submitted_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY scale, model, scenario, region, variable, year ORDER BY submitted_at)
