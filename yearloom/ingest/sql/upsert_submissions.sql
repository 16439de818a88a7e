WITH kept AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (
        PARTITION BY scale, model, scenario, region, variable, year
        ORDER BY value DESC, unit DESC NULLS LAST, category DESC NULLS LAST) = 1
), sent AS (
    SELECT * FROM (${latest_cells}) LEFT JOIN run_categories USING (model, scenario)
)
SELECT scale, if(sent.value IS NULL, kept.category, sent.category) AS category,
       model, scenario, region, variable, if(sent.value IS NULL, kept.unit, sent.unit) AS unit,
       year, coalesce(sent.value, kept.value) AS value,
       CASE WHEN sent.value IS NULL THEN 'kept' WHEN kept.value IS NULL THEN 'inserted' ELSE 'updated'
       END AS origin
FROM kept FULL JOIN sent USING (scale, model, scenario, region, variable, year)
