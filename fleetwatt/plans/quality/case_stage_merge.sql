WITH lines AS (
    SELECT * FROM quality_cases
    WHERE id_caso IS NOT NULL
    QUALIFY etapa IN (1, 4) OR etapa = 0 AND exportado = max(exportado) OVER (PARTITION BY familia, etapa)
), winners AS (
    SELECT DISTINCT ON (familia, id_caso) * FROM lines ORDER BY etapa DESC, exportado, fila
), appeals AS (
    SELECT familia, id_caso, etapa, last(estado ORDER BY exportado, fila) AS latest
    FROM lines
    WHERE familia = 'ICO' AND etapa = 1 AND estado IS NOT NULL
    GROUP BY ALL
)
SELECT familia AS family, id_caso AS case_id, CASE etapa WHEN 4 THEN 'final' WHEN 1 THEN 'open' ELSE 'draft' END AS stage,
    fila AS source_row, coalesce(latest, estado) AS status,
    trim(regexp_replace(empresa, '[ \t\r\n]+', ' ', 'g'), ' ') AS company, fecha AS occurred_at,
    coalesce(f_cierre_dp, f_inicio_dp + 5) AS closes_on
FROM winners LEFT JOIN appeals USING (familia, id_caso, etapa)
