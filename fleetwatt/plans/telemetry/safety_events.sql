-- uses: typed_frames, stop_arrivals
WITH frames AS (
    SELECT *, id_vehiculo AS vehicle, tipo_trama AS kind,
        date_diff('second', lag(read_at) OVER (PARTITION BY tipo_trama, id_vehiculo, day ORDER BY read_at), read_at) AS gap
    FROM typed_frames
    WHERE id_vehiculo IS NOT NULL
), events AS (
    SELECT vehicle, day, read_at, kind, NULL AS burst,
        CASE kind WHEN 'EV19' THEN codigo_comportamiento_anomalo WHEN 'ALA1' THEN aceleracion_vehiculo END AS value
    FROM frames
    WHERE kind IN ('EV10', 'ALA1') OR kind = 'EV19' AND codigo_comportamiento_anomalo <> 4
    UNION ALL
    SELECT vehicle, day, read_at, kind,
        vehicle || '-' || day || '-' || count(*) FILTER (gap IS NULL OR gap >= if(kind = 'ALA2', 10, 5))
            OVER (PARTITION BY kind, vehicle, day ORDER BY read_at),
        round(if(kind = 'ALA2', aceleracion_vehiculo, velocidad_vehiculo))
    FROM frames
    WHERE kind IN ('ALA2', 'ALA3')
    UNION ALL
    SELECT vehicle, day, read_at, 'ALA10', NULL, estado_desgaste_frenos
    FROM frames
    WHERE kind = 'P60' AND estado_desgaste_frenos <= 15
    QUALIFY row_number() OVER (PARTITION BY vehicle, day ORDER BY read_at DESC, estado_desgaste_frenos) = 1
)
SELECT e.vehicle, e.day, e.read_at, e.kind, e.value, e.burst,
    coalesce(try_cast(regexp_extract(a.driver, '^\d{1,18}$') AS BIGINT), 0) AS driver, a.line
FROM events e
ASOF LEFT JOIN stop_arrivals a ON e.vehicle = a.vehicle AND e.day = a.day AND e.read_at >= a.arrived_at
