SELECT DISTINCT m.cod_empl, a.cod_empr AS company, a.cod_conc AS concept, a.fec_desd AS starts_on, a.fec_hast AS ends_on,
    a.can_ause AS days, a.can_ause::BIGINT * 8 AS hours, trim(l.cod_diar, ' ') AS diagnosis
FROM (SELECT cod_empl, unnest(absences) AS a FROM employees) m
LEFT JOIN (SELECT cod_empl, unnest(leaves, recursive := true) FROM employees) l
    ON l.cod_empl = m.cod_empl AND l.cod_empr = a.cod_empr AND l.cod_conc = a.cod_conc AND l.fec_desd = a.fec_desd
    AND l.fec_hast = a.fec_hast
WHERE a IS NOT NULL
