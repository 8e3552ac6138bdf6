-- Every contract with its person, its place in the list, and whether the person ever was project staff.
SELECT * EXCLUDE (contract), contract.*,
    coalesce(bool_or(contract.cod_ccos IN (2011, 2012)) OVER (PARTITION BY cod_empl), false) AS project_staff
FROM (SELECT *, unnest(contracts) AS contract, generate_subscripts(contracts, 1) AS place FROM employees)
WHERE contract IS NOT NULL
