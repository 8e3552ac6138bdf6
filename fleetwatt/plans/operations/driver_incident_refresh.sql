-- uses: driver_log_records
WITH runs AS (
    SELECT fetched_at::DATE AS run FROM landed_files WHERE feed = 'driver_log' AND json_valid(body)
)
SELECT idNovedad AS incident_id, fecha AS day, tipo_novedad AS kind,
    try_cast(regexp_extract(operador, '^\d{6}') AS INT) AS driver, puntos_pm_conciliados AS points,
    CASE procede WHEN 'SI' THEN true WHEN 'NO' THEN false END AS upheld, fetched_at::DATE AS loaded_on
FROM driver_log_records r
WHERE tipo_novedad IN ('Ausentismo', 'Daño a Flota', 'Infracciones', 'Accidentalidad') AND fecha < loaded_on
    AND loaded_on >= coalesce((SELECT max(run) FROM runs WHERE run - 20 <= r.fecha), loaded_on)
QUALIFY loaded_on = min(loaded_on) OVER (PARTITION BY fecha)
