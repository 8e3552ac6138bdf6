-- Every record of the well-formed driver logs.
SELECT file_path, site, fetched_at,
    unnest(from_json(try_cast(body AS JSON), '[{"idNovedad": "BIGINT", "fecha": "DATE", "tipo_novedad": "TEXT",
        "operador": "TEXT", "puntos_pm_conciliados": "DOUBLE", "procede": "TEXT"}]'), recursive := true)
FROM landed_files
WHERE feed = 'driver_log'
