-- Every record of the successful vehicle polls.
WITH polls AS (
    SELECT file_path, site, fetched_at,
        from_json(try_cast(body AS JSON), '{"status": "BIGINT", "periodic_60": [{"idVehiculo": "TEXT",
            "fechaHoraLecturaDato": "TEXT", "nivelRestanteEnergia": "DOUBLE", "kilometrosOdometro": "DOUBLE",
            "patio": "TEXT", "localizacionVehiculo": [{"latitud": "DOUBLE"}]}]}') AS poll
    FROM landed_files
    WHERE feed = 'vehicle_poll'
)
SELECT *, try_strptime(fechaHoraLecturaDato, '%d/%m/%Y %H:%M:%S') AS read_at
FROM (
    SELECT file_path, site, fetched_at, generate_subscripts(poll.periodic_60, 1) AS place,
        unnest(poll.periodic_60, max_depth := 2)
    FROM polls
    WHERE poll.status = 1
)
