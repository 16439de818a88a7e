WITH inputs AS (
    ${scope_inputs}
), points AS (
    SELECT struct_pack(model, scenario, region, scope) AS series, year, max(value) AS value
    FROM inputs GROUP BY ALL
), yearly AS (
    SELECT unnest(series), year,
           CASE WHEN series.scope IN ('total', 'ele') THEN value ELSE greatest(value, 0) END AS value
    FROM (${yearly_natural})
)
SELECT model, scenario, region, scope, (${first_unit}) AS unit, year,
       CASE WHEN scope NOT IN ('total', 'ele', 'trp') AND year < 2025
                 AND max(value) FILTER (year = 2025) OVER w <= 0.05
            THEN arg_min(value, year) OVER w ELSE value END AS value
FROM yearly
WINDOW w AS (PARTITION BY model, scenario, region, scope)
