-- The rows of paired(model, scenario, region, scope, year, emission, activity) with intensity and peak.
WITH intensities AS (
    SELECT *, CASE WHEN activity <> 0 THEN emission / activity
                   WHEN emission > 0 THEN 'inf'::DOUBLE
                   WHEN emission < 0 THEN '-inf'::DOUBLE
                   ELSE 'nan'::DOUBLE END AS intensity
    FROM paired
), peaks AS (
    SELECT model, scenario, region, scope, intensity AS peak_intensity, year AS peak_year
    FROM intensities
    WHERE NOT isnan(intensity)
    QUALIFY row_number() OVER (PARTITION BY model, scenario, region, scope ORDER BY intensity DESC, year) = 1
)
SELECT * FROM intensities LEFT JOIN peaks USING (model, scenario, region, scope)
