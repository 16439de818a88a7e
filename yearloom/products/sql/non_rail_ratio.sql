WITH rail AS (
    SELECT model, scenario, region, year, max(value) AS rail
    FROM (${product_scope})
    WHERE variable = 'Final Energy|Transportation|Rail' AND year = 2100 AND region <> 'R10ROWO'
    GROUP BY ALL
), totals AS (
    SELECT model, scenario, region, year, nullif(max(value), 0) AS total
    FROM (${included_scope})
    WHERE variable = 'Final Energy|Transportation|Electricity'
    GROUP BY ALL
)
SELECT region, year, 1 - avg(rail / total) AS trp_ele_exc_rail, count(total) AS runs
FROM rail LEFT JOIN totals USING (model, scenario, region, year)
GROUP BY ALL
