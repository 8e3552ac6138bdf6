WITH checked AS (
    SELECT *, CASE
        WHEN file_path LIKE '%.json' THEN json_type(try_cast(body AS JSON)) IN ('ARRAY', 'OBJECT')
        WHEN file_path LIKE '%.xml' THEN regexp_matches(body, '</(response|Envelope)>\s*$')
        WHEN file_path LIKE '%.xlsx' THEN hex(content)[-44:-37] = '504B0506'
        WHEN file_path LIKE '%.html' THEN body ILIKE '%</html>%'
        WHEN file_path LIKE '%.csv' THEN regexp_matches(body, ';MWh\s*$|;.*\n(.*\n)*$')
        ELSE body <> ''
    END IS NOT TRUE AS broken
    FROM landed_files
)
SELECT feed, fetched_at::DATE AS day, count(*) AS files, count(*) FILTER (broken) AS failed,
    min(file_path) FILTER (broken) AS first_failed
FROM checked
GROUP BY ALL
