WITH changes AS (
    SELECT model, scenario, o.category AS old_category, c.category AS new_category, count(*) AS row_count,
           coalesce(o.category IN ('C1', 'C2', 'C3', 'C4'), false) AS was_in,
           coalesce(c.category IN ('C1', 'C2', 'C3', 'C4'), false) AS is_in
    FROM observations AS o LEFT JOIN run_categories AS c USING (model, scenario)
    WHERE o.category IS DISTINCT FROM c.category
    GROUP BY ALL
)
SELECT model, scenario, old_category, new_category, row_count,
       CASE WHEN was_in = is_in THEN 'none' WHEN is_in THEN 'enters' ELSE 'leaves' END AS effect
FROM changes
