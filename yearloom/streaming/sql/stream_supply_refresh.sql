WITH newest AS (
    SELECT submission_id FROM submissions
    WHERE scale = 'r10' AND starts_with(variable, 'Secondary Energy|Electricity')
    QUALIFY row_number() OVER (
        PARTITION BY model, scenario, region, variable ORDER BY submitted_at DESC, submission_id DESC) = 1
), points AS (
    SELECT DISTINCT struct_pack(model, scenario, region, variable, submission_id) AS series, year, value
    FROM (${submitted_cells}) JOIN newest USING (submission_id)
)
SELECT series.model, series.scenario, series.region, series.variable, year, greatest(value, 0) AS value,
       series.submission_id
FROM (${yearly_natural})
