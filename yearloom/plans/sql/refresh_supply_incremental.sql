WITH merged AS (
    ${upsert_submissions}
)
SELECT * EXCLUDE (unit)
FROM (WITH observations AS (SELECT * FROM merged) SELECT * FROM (${electricity_supply_yearly}))
