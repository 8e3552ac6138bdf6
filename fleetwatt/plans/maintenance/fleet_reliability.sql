WITH records AS (
    SELECT unnest(from_json(try_cast(body AS JSON) -> 'data', '[{"id": "BIGINT", "vehicle_plate": "TEXT",
        "system_name": "TEXT", "date_created": "TIMESTAMP", "issue_date_closed": "TIMESTAMP"}]'), recursive := true)
    FROM landed_files
    WHERE feed = 'outages'
), outages AS (
    SELECT vehicle_plate AS plate, date_created AS opened, least(max(issue_date_closed), '2024-04-01') AS closed,
        (max(issue_date_closed) <= '2024-04-01') IS NOT TRUE AS is_open
    FROM records
    WHERE vehicle_plate IS NOT NULL AND date_created < '2024-04-01' AND system_name IS DISTINCT FROM ''
    GROUP BY vehicle_plate, id, date_created
    HAVING opened <= closed
), openings AS (
    SELECT DISTINCT plate, opened FROM outages o
    WHERE NOT EXISTS (FROM outages e WHERE e.plate = o.plate AND e.opened < o.opened AND e.closed >= o.opened)
), stays AS (
    SELECT s.plate, s.opened, count(*) AS outages, bool_or(is_open) AS is_open,
        date_sub('second', s.opened, max(closed)) / 3600 AS down,
        date_sub('second', lag(max(closed)) OVER (PARTITION BY s.plate ORDER BY s.opened), s.opened) / 3600 AS service
    FROM outages o
    ASOF JOIN openings s ON s.plate = o.plate AND o.opened >= s.opened
    GROUP BY s.plate, s.opened
)
SELECT plate, sum(outages)::BIGINT AS outages, count(*) AS stays, count(*) FILTER (service <= 72) AS relapses,
    bool_or(is_open) AS is_down, sum(down) AS down_hours, avg(down) FILTER (NOT is_open) AS mean_repair_hours,
    avg(service) AS mean_service_hours,
    1 - sum(down) * 3600 / date_sub('second', min(opened), TIMESTAMP '2024-04-01') AS availability
FROM stays
GROUP BY plate
