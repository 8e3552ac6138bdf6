WITH elements AS (
    SELECT file_path, site, fetched_at, unnest(regexp_extract_all(body, '(?s)<reading>.*?</reading>')) AS xml
    FROM landed_files
    WHERE feed = 'hourly_meter' AND site IS NOT NULL AND regexp_matches(body, '</response>\s*$')
), accepted AS (
    SELECT *, try_cast(regexp_extract(xml, '<fecha>(\d{4}-\d\d-\d\d)<', 1) AS DATE) AS day,
        regexp_extract_all(xml, '<hora(\d+>-?\d+(\.\d+)?)<', 1) AS hours
    FROM elements
    QUALIFY bool_and(day IS NOT NULL AND len(hours) = 24) OVER (PARTITION BY file_path)
), earliest AS (
    SELECT * FROM accepted QUALIFY rank() OVER (PARTITION BY site, day ORDER BY fetched_at, file_path) = 1
)
SELECT site, day, regexp_extract(xml, '<canal>([^<]+)', 1) AS channel, split_part(item, '>', 1)::INT AS hour,
    sum(split_part(item, '>', 2)::DOUBLE) AS amount
FROM (SELECT *, unnest(hours) AS item FROM earliest)
WHERE xml LIKE '%<funcion>principal<%' AND channel <> ''
GROUP BY ALL
