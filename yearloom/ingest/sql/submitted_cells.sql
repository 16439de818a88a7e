-- One row per row of submissions and non-null year cell.
SELECT * EXCLUDE (cell), cell[2:]::INTEGER AS year
FROM (UNPIVOT (SELECT * FROM submissions) ON COLUMNS('^y[0-9]{4}') INTO NAME cell VALUE value)
