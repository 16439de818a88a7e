-- The observations that the data products draw on.
SELECT * FROM observations WHERE scale = 'r10' AND category IN ('C1', 'C2', 'C3', 'C4')
