-- uses: employee_contracts
WITH family AS (
    SELECT * FROM (SELECT cod_empl, unnest(relatives) AS r FROM employees) WHERE r IS NOT NULL
)
SELECT cod_empl, cod_empr AS company, fec_cont AS hired_on, r.nom_fami AS relative_name,
    CASE r.tip_rela WHEN 'H' THEN 'Hijo' WHEN 'C' THEN 'Conyuge' WHEN 'P' THEN 'Padre' WHEN 'M' THEN 'Madre'
        WHEN 'J' THEN 'Hijastro' WHEN 'T' THEN 'Tio' WHEN 'R' THEN 'Referencia' WHEN 'B' THEN 'Beneficiario'
        ELSE r.tip_rela END AS relationship,
    (2024 - year(r.fec_naci))::INT AS relative_age
FROM employee_contracts LEFT JOIN family USING (cod_empl)
WHERE NOT project_staff
