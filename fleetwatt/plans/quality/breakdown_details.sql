-- uses: cases_with_lines
WITH notes AS (
    SELECT case_id, strip_accents(descripcion) AS note FROM cases_with_lines WHERE family = 'DPV'
), cut AS (
    SELECT *, list_transform(['', 'ruta', 'tabla', 'via', 'av|calle|carre|trans|tv|cll|cra', 'op'], lambda marker:
        trim(regexp_replace(nullif(regexp_extract(note, '(?i)((' || marker || ')[^\r\n]+?)/', 1), ''), '[ \t]+', ' ', 'g'), ' ')) AS p
    FROM notes
)
SELECT case_id, p[1] AS detail, p[2] AS route, p[3] AS duty, p[4] AS trip, p[5] AS address,
    nullif(regexp_extract(p[6], '\d+'), '') AS driver,
    CASE
        WHEN note ILIKE '%rutero%' OR note ILIKE '%ruterro%' OR note ILIKE '%ruteo%' THEN 'Rutero'
        WHEN note ILIKE '%camara%' OR note ILIKE '%camera%' THEN 'Camaras'
        WHEN note ILIKE '%timbre%' THEN 'Timbres'
        WHEN note ILIKE '%puerta%' THEN 'Puertas'
        WHEN note ILIKE '%vidrio%' THEN 'Vidrios'
        ELSE p[1]
    END AS fault
FROM cut
