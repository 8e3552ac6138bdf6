WITH units AS (
    SELECT file_path, fetched_at, body, unnest(['fuunkpi1', 'fuunkpi2']) AS slot FROM landed_files WHERE feed = 'connectors'
), snapshots AS (
    SELECT file_path, fetched_at, slot,
        unnest(from_json(json_extract(try_cast(body AS JSON), '$.fuunkpis.' || slot), '{"unit_name": "TEXT",
            "total_chargers": "INT", "available_chargers": "INT", "total_connectors": "INT",
            "available_connectors": "INT", "error_connectors": "INT", "offline_connectors": "INT"}'))
    FROM units
)
SELECT unit_name AS unit, fetched_at::DATE AS day, hour(fetched_at)::INT AS hour,
    * EXCLUDE (file_path, fetched_at, slot, unit_name),
    100 * available_chargers / nullif(total_chargers, 0) AS charger_pct,
    100 * available_connectors / nullif(total_connectors, 0) AS connector_pct
FROM snapshots
WHERE unit_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit, day, hour ORDER BY fetched_at DESC, file_path DESC, slot DESC) = 1
