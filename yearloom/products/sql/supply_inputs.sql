SELECT * FROM (${product_scope})
WHERE variable IN (
    'Secondary Energy|Electricity',
    'Secondary Energy|Electricity|Solar',
    'Secondary Energy|Electricity|Solar|PV',
    'Secondary Energy|Electricity|Solar|CSP',
    'Secondary Energy|Electricity|Wind',
    'Secondary Energy|Electricity|Wind|Onshore',
    'Secondary Energy|Electricity|Wind|Offshore')
