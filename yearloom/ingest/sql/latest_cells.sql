-- The winning cell of every submitted key.
SELECT * FROM (${submitted_cells})
QUALIFY row_number() OVER (
    PARTITION BY scale, model, scenario, region, variable, year ORDER BY submitted_at DESC, submission_id DESC) = 1
