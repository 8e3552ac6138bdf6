WITH records AS (
    SELECT unnest(from_json(try_cast(body AS JSON), '[{"idPrgTc": "BIGINT", "fecha": "DATE", "codigoBus": "TEXT",
        "tipoTarea": "TEXT", "timeOrigin": "INTERVAL", "timeDestiny": "INTERVAL", "km": "DOUBLE",
        "estadoOperacion": "TEXT"}]'), recursive := true)
    FROM landed_files
    WHERE feed = 'planned_tasks'
)
SELECT idPrgTc AS task_id, fecha AS day, codigoBus AS vehicle,
    regexp_replace(tipoTarea, '(?s)^.*?([A-Z]{2}\d{3}).*$', '\1') AS route, estadoOperacion AS state, km / 100 AS km,
    (epoch(timeOrigin) % 86400)::INT AS start_second, (epoch(timeDestiny) % 86400)::INT AS end_second
FROM records
WHERE fecha IS NOT NULL AND estadoOperacion IN ('Eliminado', 'Ejecutado Parcial', 'Adicional')
