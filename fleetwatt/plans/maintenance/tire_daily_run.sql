WITH pages AS (
    SELECT site, fetched_at::DATE AS day, feed, file_path, try_cast(body AS JSON) -> 'results' AS results,
        json_type(results) IS DISTINCT FROM 'ARRAY' AS bad
    FROM landed_files WHERE feed IN ('tire_moves', 'tires')
), sound AS (
    SELECT site, day, feed, list_filter(flatten(list(from_json(results, '[{"id": "BIGINT", "codigo": "TEXT", "vida": "INT",
        "tipo_eje": "TEXT", "fecha_ultima_inspeccion": "TIMESTAMP", "km_recorrido_acumulado_total": "BIGINT",
        "fecha_desecho": "DATE"}]'))), lambda r: r IS NOT NULL) AS records
    FROM pages GROUP BY site, day, feed HAVING NOT bool_or(bad)
), runs AS (
    SELECT site, day, count(*) AS pages, count(*) FILTER (bad) AS bad_pages, min(file_path) FILTER (bad) AS first_bad,
        bool_or(bad AND feed = 'tire_moves') AS moves_failed, bool_or(bad AND feed = 'tires') AS tires_failed
    FROM pages GROUP BY ALL
), states AS (
    SELECT *,
        coalesce((SELECT arg_max(records, s.day) FROM sound s
            WHERE feed = 'tire_moves' AND s.site IS NOT DISTINCT FROM r.site AND s.day <= r.day), []) AS moves,
        coalesce((SELECT arg_max(records, s.day) FROM sound s
            WHERE feed = 'tires' AND s.site IS NOT DISTINCT FROM r.site AND s.day <= r.day), []) AS tires
    FROM runs r
), scrap AS (
    SELECT *, [t.codigo FOR t IN tires IF t.fecha_desecho IS NOT NULL] AS scrapped FROM states
)
SELECT site, day, pages, bad_pages, moves_failed, tires_failed, len(moves) AS move_rows, len(tires) AS tire_rows,
    len(list_distinct([m.codigo FOR m IN moves IF m.vida = 0 AND m.codigo NOT LIKE 'B%' AND m.id IS NOT NULL
        AND m.tipo_eje IS NOT NULL AND m.fecha_ultima_inspeccion IS NOT NULL
        AND m.km_recorrido_acumulado_total IS NOT NULL AND NOT list_contains(scrapped, m.codigo)])) AS rated_tires,
    bad_pages || ' broken, the first being ' || first_bad AS error
FROM scrap
