SELECT DISTINCT ON (cod_empl) cod_empl, l.num_docu AS licence, l.fec_venc AS expires_on
FROM (SELECT cod_empl, unnest(licences) AS l, generate_subscripts(licences, 1) AS place FROM employees)
WHERE l IS NOT NULL
ORDER BY l.fec_venc DESC NULLS FIRST, place DESC
