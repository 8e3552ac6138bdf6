-- uses: employee_contracts
SELECT DISTINCT cod_empl, nro_cont, cod_empr, fec_cont, (2024 - year(fec_naci))::INT AS age,
    CASE
        WHEN year(fec_naci) BETWEEN 1946 AND 1964 THEN 'BabyBoomer'
        WHEN year(fec_naci) BETWEEN 1965 AND 1979 THEN 'Generacion X'
        WHEN year(fec_naci) BETWEEN 1980 AND 2000 THEN 'Generacion Y'
        WHEN year(fec_naci) BETWEEN 2001 AND 2010 THEN 'Generacion Z'
        ELSE 'Alfa'
    END AS generation,
    date_diff('month', fec_cont, DATE '2024-04-01')::INT AS tenure_months,
    CASE WHEN tenure_months < 6 THEN '0-6' WHEN tenure_months < 12 THEN '06-12' WHEN tenure_months < 18 THEN '12-18'
        WHEN tenure_months < 24 THEN '18-24' WHEN tenure_months >= 24 THEN 'Mas de 24' END AS tenure_band,
    coalesce(sex_empl = 'M' AND age >= 61 OR sex_empl = 'F' AND age >= 56, false) AS near_pension
FROM employee_contracts
WHERE NOT project_staff
