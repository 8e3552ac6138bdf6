-- The frames with a readable read time, with parsed times, position and delay.
WITH parsed AS (
    SELECT *,
        list_transform([fecha_hora_lectura_dato, fecha_hora_envio_dato], lambda t:
            CASE WHEN regexp_full_match(t, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d\.\d{1,3}')
                THEN try_strptime(rpad(t, 23, '0'), '%d/%m/%Y %H:%M:%S.%g') END) AS times,
        list_transform([localizacion_vehiculo.latitud, localizacion_vehiculo.longitud], lambda t:
            CASE WHEN regexp_full_match(t, '-?\d+(\.\d+)?') THEN try_cast(t AS DOUBLE) END) AS place
    FROM telemetry_frames
)
SELECT * EXCLUDE (times, place), times[1] AS read_at, times[2] AS sent_at, times[1]::DATE AS day,
    place[1] AS latitude, place[2] AS longitude, date_diff('second', times[1], times[2]) AS delay
FROM parsed
WHERE times[1] IS NOT NULL
