WITH emissions AS (
    ${co2_emissions_yearly}
)
SELECT model, scenario, region, year, a.scope AS sector, a.value AS actual, b.value AS bau,
       if(abs(b.value - a.value) < 1e-9, 0, b.value - a.value) AS saving
FROM emissions AS a JOIN emissions AS b USING (model, scenario, region, year)
WHERE b.scope = a.scope || '_bau' AND isfinite(a.value) AND isfinite(b.value)
