WITH elements AS (
    SELECT site, unnest(regexp_extract_all(body, '(?s)<Task>.*?</Task>|<Block>.*?</Block>|<Summary>.*?</Summary>')) AS xml
    FROM landed_files
    WHERE feed = 'schedule' AND regexp_matches(body, '</Envelope>\s*$')
), pieces AS (
    SELECT site, xml, regexp_extract(xml, '\w+') AS kind, unnest(if(xml LIKE '<Summary%', ['1', '2', '3'], [''])) AS suffix
    FROM elements
), fields AS (
    SELECT *, try_strptime(regexp_extract(xml, '<Date>(\d\d/\d\d/\d{4})<', 1), '%d/%m/%Y') AS midnight,
        upper(nullif(regexp_extract(xml, '<Service>([^<]*)', 1), '')) AS duty,
        replace(nullif(regexp_extract(xml, '<Driver>([^<]*)', 1), ''), '&#x27;', '''') AS name,
        list_transform(['StartTime', 'EndTime', 'Duration'], lambda tag:
            epoch(try_cast(replace(replace(replace(replace(translate(
                regexp_extract(xml, '<' || tag || suffix || '>(P(\d+D)?T(\d+H)?(\d+M)?(\d+S)?)<', 1), 'PT', ''),
                'D', ' days '), 'H', ' hours '), 'M', ' minutes '), 'S', ' seconds ') AS INTERVAL))::BIGINT) AS spans
    FROM pieces
)
SELECT kind, coalesce(try_cast(suffix AS INT), 1) AS piece, site, midnight::DATE AS day,
    CASE
        WHEN kind <> 'Task' THEN duty
        WHEN duty LIKE '%MANTENI%' OR duty LIKE '%MTTO%' THEN 'MANTENIMIENTO'
        WHEN duty LIKE '%ALISTAMI%' THEN 'ALISTAMIENTO'
        WHEN duty LIKE '%APOYO%' THEN 'APOYO TECNICO'
        WHEN duty[:2] IN ('FC', 'FE') THEN 'SERCON'
        WHEN duty LIKE 'DISPONIBLE OPE%' THEN 'DISPONIBLE'
        WHEN duty LIKE '%CAPACI%' THEN 'CAPACITACION'
        ELSE duty
    END AS service,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(name, '\pL+|\PL+')], '') AS driver,
    if(spans[3] = 0, NULL, midnight + to_seconds(spans[1])) AS start_at,
    if(spans[3] = 0, NULL, midnight + to_seconds(spans[2])) AS end_at,
    spans[3] AS seconds
FROM fields
WHERE midnight IS NOT NULL
