WITH links AS (
    SELECT site, unnest(regexp_extract_all(regexp_replace(body, '(?s)<!--.*?-->', '', 'g'),
        '(?i)<a\s(?:[^>]*\s)?href\s*=\s*("[^"]*"|''[^'']*'')', 1))[2:-2] AS href
    FROM landed_files
    WHERE feed = 'listing' AND site IS NOT NULL
)
SELECT DISTINCT site AS system, href, regexp_extract(href, '\d+') AS file_date
FROM links
WHERE href LIKE '%.zip' AND file_date <> '' AND NOT EXISTS (
    SELECT 1 FROM fare_taps WHERE sistema = site AND regexp_extract(archivo, '\d+') = regexp_extract(href, '\d+'))
