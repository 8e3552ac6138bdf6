-- A day belongs to the first run with records for it that is not before the last run to clear it.
WITH files AS (
    SELECT fetched_at::DATE AS run, body FROM landed_files WHERE feed = 'accidents' AND json_valid(body)
), records AS (
    SELECT run, unnest(from_json(try_cast(body AS JSON), '[{"id": "BIGINT", "fecha": "DATE", "hora": "TIME",
        "codigo": "TEXT", "codigo_operador": "BIGINT", "tipo_evento": "TEXT", "causalidad": "TEXT"}]'), recursive := true)
    FROM files
), stored AS (
    SELECT * FROM records r
    WHERE fecha IN (SELECT fecha FROM bus_activity) AND codigo_operador IS DISTINCT FROM 0
        AND coalesce(tipo_evento, '') NOT IN ('TM18 - Vandalismo', 'Seguridad y convivencia ')
        AND run >= coalesce((SELECT max(f.run) FROM files f WHERE f.run - 30 <= r.fecha), run)
    QUALIFY run = min(run) OVER (PARTITION BY fecha)
)
SELECT id, fecha AS day, codigo AS vehicle,
    CASE tipo_evento[:4] WHEN 'TM01' THEN 'Simple' WHEN 'TM02' THEN 'Lesionados' WHEN 'TM16' THEN 'Victima Mortal' END AS severity,
    CASE tipo_evento[:4] WHEN 'TM01' THEN 1 WHEN 'TM02' THEN 3 WHEN 'TM16' THEN 16 END AS points,
    coalesce(tipo_evento[:4] IN ('TM02', 'TM16'), false) AS legal_attends,
    coalesce(causalidad LIKE '%TERCERO', false) AS third_party,
    (SELECT a.descripcion FROM bus_activity a
        WHERE a.fecha = s.fecha AND a.codigo_bus = s.codigo AND a.hora_referencia::TIME <= s.hora
        ORDER BY a.hora_referencia::TIME DESC, a.descripcion DESC LIMIT 1) AS stop
FROM stored s
