SELECT cod_empl, cod_empr AS company, cod_conc AS concept, fec_acum AS paid_on,
    (fec_acum - INTERVAL 1 MONTH)::DATE AS worked_on, can_acum AS hours, val_acum AS amount
FROM (SELECT cod_empl, unnest(payroll, recursive := true) FROM employees)
WHERE cod_conc BETWEEN 121 AND 127 OR cod_conc IN (141, 184)
