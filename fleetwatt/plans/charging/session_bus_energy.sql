-- uses: first_sessions, bus_assets
WITH sessions AS (
    SELECT *, lower(trim(moduleid, ' '))[:12] AS code
    FROM first_sessions
    WHERE start_at IS NOT NULL AND soc_gain > 0 AND code NOT IN ('', '-')
), modules AS (
    SELECT assetnum, unnest(modules) AS serial FROM bus_assets
), matched AS (
    SELECT *, (SELECT min(assetnum) FROM modules WHERE serial[:12] = code) AS by_module,
        (SELECT min(assetnum) FROM bus_assets WHERE lower(assetnum) = code) AS by_plate
    FROM sessions
)
SELECT id AS transaction_id, assetnum, if(by_module IS NULL, 'plate', 'module') AS matched_by, bus_class, start_at,
    m.soc_gain::DOUBLE AS soc_gain,
    CASE
        WHEN total_value = 0 AND bus_class = 'BUSETON' THEN m.soc_gain * 2.82
        WHEN total_value = 0 AND bus_class = 'PADRON' THEN m.soc_gain * 3.7
        ELSE total_value
    END::DOUBLE AS kwh,
    coalesce(total_value = 0 AND bus_class IN ('BUSETON', 'PADRON'), false) AS imputed
FROM matched m
JOIN bus_assets ON assetnum = coalesce(by_module, by_plate)
