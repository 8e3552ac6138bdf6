WITH typed AS (
    SELECT cod_empl, dir_resi AS address FROM employees
    UNION ALL BY NAME
    SELECT fetched_at,
        unnest(from_json(try_cast(body AS JSON), '[{"address": "TEXT", "lat": "DOUBLE", "lng": "DOUBLE"}]'), recursive := true)
    FROM landed_files
    WHERE feed = 'geocodes'
), normalised AS (
    SELECT * REPLACE (nullif(array_to_string([
        CASE w WHEN 'CR' THEN 'CARRERA' WHEN 'AK' THEN 'CARRERA' WHEN 'CL' THEN 'CALLE' WHEN 'DG' THEN 'DIAGONAL'
            WHEN 'AV' THEN 'AVENIDA' WHEN 'TV' THEN 'TRANSVERSAL' ELSE w END
        FOR w IN regexp_extract_all(replace(split_part(upper(address), ',', 1), '#', ''), '[^ \t\r\n]+')
    ], ' '), '') || ', Villa Ejemplo' AS address)
    FROM typed
), best AS (
    SELECT DISTINCT ON (address) address, lat AS latitude, lng AS longitude
    FROM normalised
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    ORDER BY fetched_at DESC, lat DESC, lng DESC
)
SELECT cod_empl, address, latitude, longitude, address IS NOT NULL AND latitude IS NULL AS pending
FROM normalised LEFT JOIN best USING (address)
WHERE cod_empl IS NOT NULL
