-- uses: tire_move_records, tire_register_records
WITH lives AS (
    SELECT codigo, max(try_cast(regexp_extract(trim(life), '^\d{1,9}$') AS INT)) AS lives
    FROM (SELECT codigo, unnest(string_split(historico_vidas, ',')) AS life FROM tire_register_records)
    GROUP BY codigo
)
SELECT id AS move_id, codigo AS tire, tipo_inspeccion AS kind, fecha_ultima_inspeccion AS inspected_at,
    strftime(inspected_at, '%Y%m%d')::INT AS date_key,
    CASE
        WHEN kind = 'Rotación Vehículo' THEN posicion_final
        WHEN kind IN ('Montaje', 'Inspección') THEN coalesce(posicion_montaje, posicion_final)
        ELSE posicion_montaje
    END AS position,
    coalesce(km_recorrido_inspeccion, 0) AS km, lives.lives
FROM tire_move_records LEFT JOIN lives USING (codigo)
