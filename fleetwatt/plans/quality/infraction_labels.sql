-- uses: cases_with_lines
WITH judged AS (
    SELECT *,
        CASE
            WHEN tipo_novedad = 'I5006' THEN 'Aseo'
            WHEN tipo_novedad IN ('I5007', 'I5014', 'I5016', 'I5017') THEN 'Mantenimiento'
            WHEN tipo_novedad = 'I8007' THEN 'Autorregulacion'
        END AS by_code,
        CASE
            WHEN contains(descripcion, 'sin validar pasaje') THEN 'Ingreso de forma irregular'
            WHEN contains(descripcion, 'omite parada') THEN 'No cumplir con las paradas'
            WHEN contains(descripcion, 'consume alimentos') THEN 'Consumir alimentos'
            WHEN contains(descripcion, 'rutero') OR contains(descripcion, 'informador')
                OR contains(descripcion, 'Informador') THEN 'Rutero'
            WHEN contains(descripcion, 'fumando') THEN 'Fumar en recorrido'
        END AS by_text
    FROM cases_with_lines
    WHERE family = 'ICO'
)
SELECT case_id, tipo_novedad AS code, puntos AS points, coalesce(by_code, by_text) AS label,
    CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_text IS NOT NULL THEN 'text' END AS decided_by
FROM judged
