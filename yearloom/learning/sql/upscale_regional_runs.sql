WITH targets AS MATERIALIZED (
    SELECT *, count(*) FILTER (member <> 'R10ROWO') OVER (PARTITION BY scale, region) AS required
    FROM (
        SELECT scale, region, member FROM (${infer_region_membership})
        UNION SELECT 'world', 'World', region FROM region_list
        UNION SELECT 'world', 'World', 'R10ROWO')
), fine AS (
    SELECT model, scenario, region AS member, variable, unit, year, value
    FROM observations
    WHERE scale = 'r10' AND NOT starts_with(variable, 'Price|')
    QUALIFY row_number() OVER (
        PARTITION BY model, scenario, region, variable, year ORDER BY value DESC, unit DESC NULLS LAST) = 1
)
SELECT scale, model, scenario, region, variable, min(unit) AS unit, year, sum(value) AS value, count(*) AS members
FROM fine JOIN targets USING (member) ANTI JOIN observations USING (scale, model, scenario, region, variable, year)
GROUP BY scale, model, scenario, region, variable, year, required
HAVING count(*) FILTER (member <> 'R10ROWO') = required AND count(DISTINCT unit) < 2
