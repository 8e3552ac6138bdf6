WITH uses (link, target, value) AS (
    SELECT 'telemetry_frames.id_vehiculo', 'bus', id_vehiculo FROM telemetry_frames
    UNION ALL SELECT 'bus_activity.codigo_bus', 'bus', codigo_bus FROM bus_activity
    UNION ALL SELECT 'bus_activity.conductor', 'employee', conductor FROM bus_activity
    UNION ALL SELECT 'trip_details.vehiculo', 'bus', vehiculo FROM trip_details
    UNION ALL SELECT 'fare_taps.id_vehiculo', 'bus', id_vehiculo FROM fare_taps
    UNION ALL SELECT 'charge_transactions.charge_box_name', 'charger', charge_box_name FROM charge_transactions
    UNION ALL SELECT 'charger_errors.charge_box_alias', 'charger', charge_box_alias FROM charger_errors
    UNION ALL SELECT 'work_orders.assetnum', 'asset', assetnum FROM work_orders
    UNION ALL SELECT 'work_orders.parent', 'work order', parent::TEXT FROM work_orders
), known (kind, name) AS (
    SELECT 'bus', nullif(regexp_replace(description, '\D', '', 'g'), '') FROM assets WHERE assettype = 'FLOTA'
    UNION ALL SELECT 'charger', assetnum FROM assets WHERE assettype = 'CARGADOR'
    UNION ALL SELECT 'asset', assetnum FROM assets
    UNION ALL SELECT 'employee', cod_inte FROM employees
    UNION ALL SELECT 'work order', wonum::TEXT FROM work_orders
), keyed AS (
    SELECT *, CASE link
        WHEN 'telemetry_frames.id_vehiculo' THEN if(value LIKE 'Z%', value[2:], NULL)
        WHEN 'bus_activity.codigo_bus' THEN if(replace(value, '-', '') LIKE 'Z%', replace(value, '-', '')[2:], NULL)
        WHEN 'trip_details.vehiculo' THEN regexp_replace(value, '\D', '', 'g')
        ELSE value
    END AS key
    FROM uses
), matched AS (
    SELECT *, (SELECT count(*) FROM known WHERE kind = target AND name = key) AS matches FROM keyed
)
SELECT link, target, count(matches) AS row_count, row_count - count(value) AS missing,
    count(value) FILTER (matches = 0) AS dangling, count(*) FILTER (matches > 1) AS ambiguous
FROM (VALUES
    ('telemetry_frames.id_vehiculo', 'bus'), ('bus_activity.codigo_bus', 'bus'), ('bus_activity.conductor', 'employee'),
    ('trip_details.vehiculo', 'bus'), ('fare_taps.id_vehiculo', 'bus'), ('charge_transactions.charge_box_name', 'charger'),
    ('charger_errors.charge_box_alias', 'charger'), ('work_orders.assetnum', 'asset'), ('work_orders.parent', 'work order')
) links (link, target)
LEFT JOIN matched USING (link, target)
GROUP BY link, target
