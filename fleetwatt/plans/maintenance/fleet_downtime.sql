WITH records AS (
    SELECT unnest(from_json(try_cast(body AS JSON) -> 'data', '[{"id": "BIGINT", "vehicle_plate": "TEXT",
        "system_name": "TEXT", "issue_type_det": "TEXT", "date_created": "TIMESTAMP",
        "issue_date_closed": "TIMESTAMP"}]'), recursive := true)
    FROM landed_files
    WHERE feed = 'outages'
), outages AS (
    SELECT *, [c FOR c IN generate_series(date_created::DATE + TIME '05:30:00', issue_date_closed, INTERVAL 1 DAY)
        IF c >= date_created] AS cutoffs
    FROM (SELECT DISTINCT * FROM records)
    WHERE date_created IS NOT NULL AND system_name IS DISTINCT FROM ''
)
SELECT id AS outage_id, vehicle_plate AS plate,
    if(issue_type_det LIKE '%TM0%' OR issue_type_det LIKE '%TM1%', 'Accidente', issue_type_det) AS issue,
    date_sub('second', date_created, issue_date_closed) AS total_seconds, cutoffs[n] AS cutoff_at,
    CASE WHEN n = 1 THEN 'first' WHEN n = len(cutoffs) THEN 'last' WHEN n > 1 THEN 'middle' END AS position,
    date_sub('second', if(n = 1, date_created, cutoffs[n - 1]), cutoff_at)
        + if(n = len(cutoffs), date_sub('second', cutoff_at, issue_date_closed), 0) AS cutoff_seconds
FROM (SELECT *, unnest(if(len(cutoffs) > 0, generate_series(1, len(cutoffs)), [NULL])) AS n FROM outages)
