-- Every record of the well-formed pages of tire moves.
SELECT unnest(list_filter(from_json(try_cast(body AS JSON) -> 'results', '[{"id": "BIGINT", "codigo": "TEXT", "vida": "INT",
    "tipo_eje": "TEXT", "tipo_inspeccion": "TEXT", "posicion_montaje": "INT", "posicion_final": "INT",
    "fecha_ultima_inspeccion": "TIMESTAMP", "km_recorrido_inspeccion": "BIGINT",
    "km_recorrido_acumulado_total": "BIGINT"}]'), lambda r: r IS NOT NULL), recursive := true)
FROM landed_files
WHERE feed = 'tire_moves'
