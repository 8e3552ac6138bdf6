-- uses: employee_contracts
WITH spans AS (
    SELECT cod_empl, cod_empr, coalesce(fec_venc, DATE '2024-04-01') AS last_day,
        coalesce(lag(last_day) OVER (PARTITION BY cod_empl ORDER BY fec_venc, place) + 1, fec_cont) AS first_day
    FROM employee_contracts
    WHERE cod_ccos = 2001 AND fec_cont IS NOT NULL
), days AS (
    SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans
), missed AS (
    SELECT cod_empl, unnest(absences, recursive := true) FROM employees
)
SELECT d.cod_empl, day, d.cod_empr AS company, 8 AS scheduled_hours, if(count(fec_desd) > 0, 8, 0) AS absent_hours,
    min(cod_conc) AS concept
FROM days d
LEFT JOIN (FROM missed WHERE cod_conc IS DISTINCT FROM 522) m ON m.cod_empl = d.cod_empl AND m.cod_empr = d.cod_empr
    AND day BETWEEN fec_desd AND fec_hast AND fec_desd >= first_day AND fec_hast <= last_day
GROUP BY d.cod_empl, day, d.cod_empr
