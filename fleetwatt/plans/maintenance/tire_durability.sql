-- uses: tire_move_records, tire_register_records
WITH records AS (
    SELECT codigo AS tire, fecha_ultima_inspeccion AS moment, id, km_recorrido_acumulado_total AS km,
        if(tipo_eje = 'Tracción', 'Traccion', tipo_eje) AS side
    FROM tire_move_records
    WHERE vida = 0 AND moment IS NOT NULL AND id IS NOT NULL AND km IS NOT NULL AND side IS NOT NULL AND tire NOT LIKE 'B%'
        AND tire NOT IN (SELECT codigo FROM tire_register_records WHERE fecha_desecho IS NOT NULL AND codigo IS NOT NULL)
), run_ends AS (
    SELECT *, row_number() OVER w AS place
    FROM records
    WINDOW w AS (PARTITION BY tire ORDER BY moment, id, km, side)
    QUALIFY side IS DISTINCT FROM lead(side) OVER w
), runs AS (
    SELECT *, km - lag(km, 1, 0) OVER (PARTITION BY tire ORDER BY place) AS earned FROM run_ends
)
SELECT tire, max(moment) AS last_at, arg_max(km, place) AS total_km,
    sum(if(side = 'Direccional', earned, 0))::BIGINT AS steer_km, sum(if(side = 'Traccion', earned, 0))::BIGINT AS drive_km,
    if(total_km = 0, 0, round_even(10000 * steer_km / total_km, 0) / 10000) AS steer_share,
    if(count(DISTINCT side) = 2, 'Mixta', arg_max(side, place)) AS axle
FROM runs
GROUP BY tire
