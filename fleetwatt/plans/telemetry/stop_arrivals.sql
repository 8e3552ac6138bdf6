-- One arrival per vehicle and second.
SELECT replace(codigo_bus, '-', '') AS vehicle, fecha + date_trunc('second', hora_llegada)::TIME AS arrived_at,
    fecha AS day, linea AS line, sentido_ruta AS direction, descripcion AS stop, conductor AS driver,
    nombre_conductor AS driver_name
FROM bus_activity
WHERE numero_bus IS NOT NULL AND codigo_bus IS NOT NULL AND hora_llegada IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle, arrived_at ORDER BY stop DESC, line DESC, direction DESC, driver DESC, driver_name DESC) = 1
