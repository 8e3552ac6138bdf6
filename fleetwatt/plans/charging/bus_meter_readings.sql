-- The dated readings of the buses' meters.
SELECT assetnum, r.metername, r.measureunitid, r.readingdate, r.reading::DECIMAL(24, 6) AS reading,
    r.delta::DECIMAL(24, 6) AS delta
FROM (SELECT assetnum, unnest(readings) AS r FROM assets WHERE assettype = 'FLOTA')
WHERE r.readingdate IS NOT NULL
