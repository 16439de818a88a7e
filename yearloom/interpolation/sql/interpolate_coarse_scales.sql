WITH points AS (
    SELECT struct_pack(scale, model, scenario, region, variable) AS series, year, value
    FROM (${largest_values})
    WHERE scale IN ('r5', 'r6', 'world')
)
SELECT unnest(series), year, if(least_point < 0, y.value, greatest(y.value, 0)) AS value,
       points.value IS NOT NULL AS reported
FROM (${yearly_natural}) AS y
JOIN (SELECT series, min(value) AS least_point FROM points GROUP BY series) USING (series)
LEFT JOIN points USING (series, year)
