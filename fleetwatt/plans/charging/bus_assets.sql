-- The buses with their class and vehicle number.
SELECT *, list_max([s.alnvalue FOR s IN specs IF s.assetattrid = 'TIPO']) AS bus_class,
    nullif(regexp_replace(description, '\D', '', 'g'), '') AS vehicle
FROM assets
WHERE assettype = 'FLOTA'
