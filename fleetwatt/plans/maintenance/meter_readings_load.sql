SELECT strftime(r.readingdate, '%Y%m%d')::INT AS date_key, assetnum, siteid AS company, r.metername AS meter,
    r.measureunitid AS unit, r.readingdate AS read_at, r.reading, r.delta, TIMESTAMP '2024-04-01' AS inserted_at
FROM (SELECT assetnum, siteid, unnest(readings) AS r FROM assets)
WHERE r IS NOT NULL
