WITH filled AS (
    SELECT submission_id, count(DISTINCT year) AS cells FROM (${submitted_cells}) GROUP BY ALL
)
SELECT submitted_at::DATE AS day, model, count(*) AS submitted, coalesce(sum(cells), 0)::BIGINT AS cells,
       count(*) FILTER (cells IS NULL) AS empty_rows
FROM (SELECT DISTINCT submission_id, submitted_at, model FROM submissions) LEFT JOIN filled USING (submission_id)
GROUP BY ALL
