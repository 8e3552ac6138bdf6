WITH days AS (
    SELECT conductor AS driver, fragmento AS company, fecha AS day, count(*) AS arrivals
    FROM bus_activity WHERE regexp_full_match(conductor, '[0-9]{1,18}') GROUP BY ALL
), contracts AS (SELECT cod_inte, unnest(contracts) AS e FROM employees),
licences AS (SELECT cod_inte, unnest(licences) AS e FROM employees),
absences AS (SELECT cod_inte, unnest(absences) AS e FROM employees)
SELECT driver, company, day, 'not on staff' AS finding, arrivals FROM days
WHERE driver NOT IN (SELECT cod_inte FROM contracts WHERE e.cod_empr = company)
UNION ALL
SELECT driver, company, day, 'no contract', arrivals FROM days
WHERE NOT EXISTS (FROM contracts WHERE cod_inte = driver AND day BETWEEN e.fec_cont AND coalesce(e.fec_venc, day))
UNION ALL
SELECT driver, company, day, 'no licence', arrivals FROM days
WHERE NOT EXISTS (FROM licences WHERE cod_inte = driver AND e IS NOT NULL AND coalesce(e.fec_venc, day) >= day)
UNION ALL
SELECT driver, company, day, 'absent', arrivals FROM days
WHERE EXISTS (FROM absences WHERE cod_inte = driver AND day BETWEEN e.fec_desd AND e.fec_hast)
