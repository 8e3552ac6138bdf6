WITH records AS (
    SELECT site, unnest(list_filter(from_json(try_cast(body AS JSON), '[{"idPdMaestro": "BIGINT", "identificacion": "TEXT",
        "fechaApertura": "DATE", "fechaCierre": "DATE", "fechaCitacion": "TIMESTAMP", "estado": "TEXT",
        "gestion": "TEXT", "asistencia": "TEXT"}]'), lambda r: r IS NOT NULL), recursive := true)
    FROM landed_files
    WHERE feed = 'disciplinary'
)
SELECT site AS origin, idPdMaestro AS case_id, try_cast(regexp_extract(identificacion, '^\d{1,18}$') AS BIGINT) AS person,
    fechaApertura AS opened_on, fechaCierre AS closed_on, fechaCitacion AS summoned_at,
    strip_accents(trim(regexp_replace(estado, '[ \t\r\n]+', ' ', 'g'), ' ')) AS status,
    strip_accents(trim(regexp_replace(gestion, '[ \t\r\n]+', ' ', 'g'), ' ')) AS outcome,
    CASE asistencia WHEN 'SI' THEN true WHEN 'NO' THEN false END AS attended
FROM records
