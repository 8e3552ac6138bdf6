-- uses: employee_contracts
WITH unpaid AS (
    SELECT cod_empl, cod_empr, sum(can_ause) AS days
    FROM (SELECT cod_empl, unnest(absences, recursive := true) FROM employees) a
    WHERE cod_conc IN (492, 519, 522) AND fec_desd >= (
        SELECT min(fec_cont) FROM employee_contracts c WHERE c.cod_empl = a.cod_empl AND c.cod_empr = a.cod_empr)
    GROUP BY ALL
), taken AS (
    SELECT cod_empl, cod_empr, sum(dia_tomt + dia_tomd) AS days
    FROM (SELECT cod_empl, unnest(vacations, recursive := true) FROM employees) v
    WHERE tip_liqu = 'N' AND EXISTS (
        SELECT 1 FROM employee_contracts c
        WHERE c.cod_empl = v.cod_empl AND c.cod_empr = v.cod_empr AND ind_acti = 'A' AND fec_cau1 >= fec_cont)
    GROUP BY ALL
)
SELECT DISTINCT cod_empl, cod_empr AS company, fec_cont AS hired_on, coalesce(unpaid.days, 0)::BIGINT AS unpaid_days,
    coalesce(taken.days, 0)::BIGINT AS taken_days,
    round((DATE '2024-04-01' - fec_cont - unpaid_days) * 360 / 365 / 24 - taken_days, 2) AS days_owed
FROM employee_contracts LEFT JOIN unpaid USING (cod_empl, cod_empr) LEFT JOIN taken USING (cod_empl, cod_empr)
WHERE ind_acti = 'A' AND nom_carg NOT LIKE 'APRENDIZ%' AND cod_ccos NOT IN (2011, 2012) AND cod_empr IS NOT NULL
