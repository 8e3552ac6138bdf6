-- uses: polled_vehicles, bus_assets, bus_meter_readings
WITH polls AS (
    SELECT DISTINCT ON (idVehiculo, fetched_at) *, idVehiculo[2:] AS vehicle
    FROM polled_vehicles
    WHERE regexp_full_match(idVehiculo, 'Z\d+')
    ORDER BY file_path, place
), lists AS (
    SELECT file_path, site, fetched_at,
        json_extract(try_cast(body AS JSON), '$.fuunit[*].chgr_details[*].connectors[*]') AS items
    FROM landed_files
    WHERE feed = 'connectors'
), connectors AS (
    SELECT DISTINCT ON (site, fetched_at, placa) *, try_strptime(max_timestamp, '%d/%m/%Y %H:%M:%S') AS read_at
    FROM (
        SELECT file_path, site, fetched_at, place,
            unnest(from_json(item, '{"connector_alias": "TEXT", "status": "TEXT", "max_timestamp": "TEXT",
                "soc": "DOUBLE", "placa": "TEXT", "conn_location": "TEXT"}'))
        FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists)
    )
    ORDER BY file_path, place
), fleet AS (
    SELECT DISTINCT ON (vehicle) vehicle, assetnum, batery_max_cap FROM bus_assets ORDER BY assetnum
)
SELECT p.vehicle, p.fetched_at AS polled_at, if(c.read_at > p.read_at, c.soc, nivelRestanteEnergia) AS soc,
    if(c.read_at > p.read_at, c.read_at, p.read_at) AS read_at,
    CASE WHEN c.status IS NULL THEN 'Disconnected' WHEN c.status = 'Finishing' THEN 'Stopped' ELSE c.status END AS state,
    connector_alias AS dispenser, conn_location AS bay, localizacionVehiculo[1].latitud AS latitude,
    batery_max_cap AS target_soc,
    CASE WHEN kilometrosOdometro IS NOT NULL THEN greatest(kilometrosOdometro, (
        SELECT reading FROM bus_meter_readings r
        WHERE r.assetnum = f.assetnum AND metername = 'ODOMKMS' AND reading IS NOT NULL AND readingdate <= p.fetched_at
        ORDER BY readingdate DESC, reading DESC LIMIT 1)) END AS odometer
FROM polls p
LEFT JOIN connectors c ON c.site = p.site AND c.fetched_at = p.fetched_at AND c.placa = p.vehicle
LEFT JOIN fleet f ON f.vehicle = p.vehicle
