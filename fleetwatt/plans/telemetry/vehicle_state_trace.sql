-- uses: typed_frames
WITH numbered AS (
    SELECT id_vehiculo AS vehicle, read_at, tipo_trama AS frame_type, id_ruta AS route, nivel_restante_energia AS level,
        row_number() OVER (PARTITION BY vehicle ORDER BY read_at, frame_type, route NULLS FIRST, level NULLS FIRST) AS seq
    FROM typed_frames WHERE id_vehiculo IS NOT NULL
), filled AS (
    SELECT *, last_value(level IGNORE NULLS) OVER w AS soc, seq = 1 OR route IS DISTINCT FROM lag(route) OVER w AS changed
    FROM numbered WINDOW w AS (PARTITION BY vehicle ORDER BY seq)
), steps AS (
    SELECT *, lag(soc) OVER (PARTITION BY vehicle ORDER BY seq) - soc AS fall FROM filled
)
SELECT vehicle, seq, read_at, frame_type, route, soc, sum(if(fall > 0, fall, 0)) OVER w AS soc_used,
    changed AS route_changed, count(*) FILTER (changed) OVER w AS route_run
FROM steps WINDOW w AS (PARTITION BY vehicle ORDER BY seq)
