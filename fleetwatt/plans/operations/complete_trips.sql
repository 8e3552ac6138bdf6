-- The trips that covered more than 0.905 of their route.
WITH measured AS (
    SELECT *, list_transform([distancia_computable, longitud_ruta], lambda t:
        try_cast(regexp_extract(regexp_replace(t, '[^0-9.]', '', 'g'), '^\d+(\.\d+)?$') AS DECIMAL(20, 6))) AS lengths
    FROM trip_details
)
SELECT nullif(regexp_replace(vehiculo, '\D', '', 'g'), '') AS vehicle,
    try_strptime(regexp_extract(fecha, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS day,
    [w FOR w IN string_split(linea, ' ') IF w <> ''][2] AS route, sentido AS direction,
    hour(d_hora_real)::INT AS start_hour, date_diff('second', TIMESTAMP '1900-01-01', dur_teor) AS planned_seconds,
    date_diff('second', TIMESTAMP '1900-01-01', dur_real) AS actual_seconds, lengths[1] AS metres
FROM measured
WHERE lengths[2] > 0 AND lengths[1] * 1000 > lengths[2] * 905
