WITH candidates AS (
    SELECT list(region ORDER BY region) AS names FROM (SELECT region FROM region_list UNION SELECT 'R10ROWO')
), sets AS MATERIALIZED (
    SELECT mask, [(mask >> i & 1)::DOUBLE FOR i IN range(len(names))] AS chosen,
           list_where(names, chosen::BOOLEAN[]) AS members
    FROM (SELECT names, unnest(range(1, 1 << len(names))) AS mask FROM candidates)
), points AS (
    SELECT scale, model, scenario, region, variable, year, max(value) AS value
    FROM observations
    WHERE NOT starts_with(variable, 'Price|')
    GROUP BY ALL
), fine AS (
    SELECT model, scenario, variable, year, map(list(region), list(value)) AS by_region,
           count(*) FILTER (region IN (FROM region_list)) AS listed
    FROM points
    WHERE scale = 'r10'
    GROUP BY ALL
), cases AS MATERIALIZED (
    SELECT scale, region, value, [coalesce(by_region[name], 0) FOR name IN names] AS parts
    FROM points LEFT JOIN fine USING (model, scenario, variable, year), candidates
    WHERE scale IN ('r5', 'r6') AND coalesce(listed, 0) = (SELECT count(*) FROM region_list)
), errors AS (
    SELECT scale, region, mask, count(*) AS cases, avg(if(miss >= 1e-9, miss, 0)) AS mean_error
    FROM (
        SELECT *, abs(total - value) / nullif(abs(total) + abs(value), 0) AS miss
        FROM (SELECT scale, region, mask, value, list_dot_product(parts, chosen) AS total FROM cases, sets))
    GROUP BY scale, region, mask
    QUALIFY mean_error <= min(mean_error) OVER (PARTITION BY scale, region) + 1e-9
), best AS (
    FROM errors JOIN sets USING (mask)
    QUALIFY row_number() OVER (PARTITION BY scale, region ORDER BY len(members), members) = 1
)
SELECT scale, region, unnest(members) AS member, cases, mean_error FROM best
