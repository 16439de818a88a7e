WITH cells AS (
    SELECT upload_id, line_no, scale, fields[1] AS model, fields[2] AS scenario, fields[3] AS region,
           fields[4] AS variable, nullif(fields[5], '') AS unit,
           unnest(header_fields[6:]) AS year, unnest(fields[6:]) AS cell
    FROM (${checked_upload_lines})
    WHERE reason IS NULL
)
SELECT upload_id, line_no, scale, category, model, scenario, region, variable, unit,
       year::INTEGER AS year, cell::DOUBLE AS value
FROM cells LEFT JOIN run_categories USING (model, scenario)
WHERE cell <> ''
