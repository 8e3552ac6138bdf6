WITH listed AS (
    SELECT *, regexp_extract(regexp_replace(description, '\D', '', 'g'), '^\d{1,18}$') AS number,
        list_transform(['TIPO', 'MODELO', 'CAPACIDAD', 'BATERIA', 'CANOPI'], lambda attribute:
            [coalesce(s.alnvalue, regexp_replace(s.numvalue::TEXT, '\.0$', '')) FOR s IN specs IF s.assetattrid = attribute]) AS found
    FROM assets
), picked AS (
    SELECT *, [if(len(f) = 1, f[1], NULL) FOR f IN found] AS v FROM listed
)
SELECT assetnum, if(assettype = 'FLOTA', 'bus', 'charger') AS kind,
    if(assettype = 'FLOTA', try_cast(number AS BIGINT), NULL) AS vehicle, siteid AS company,
    (installdate + INTERVAL 5 YEAR)::DATE AS warranty_end, v[1] AS bus_class, v[2] AS model, v[3] AS capacity,
    v[4] AS battery, v[5] AS canopy, coalesce(list_max([len(f) FOR f IN found]) > 1, false) AS spec_conflict
FROM picked
WHERE assettype = 'FLOTA' AND number <> '' OR assettype = 'CARGADOR' AND serialnum IS NOT NULL
