-- uses: typed_frames
SELECT try_cast(regexp_extract(id_vehiculo, '^Z(\d{1,18})$', 1) AS BIGINT) AS vehicle, day,
    hour(read_at)::INT AS hour, id_ruta AS route, latitude, longitude, delay, delay // 10 * 10 AS delay_bin
FROM typed_frames
WHERE tipo_trama = 'P20' AND delay > 5 AND latitude > 0
