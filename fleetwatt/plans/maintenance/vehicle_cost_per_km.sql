-- uses: booked_lines, bus_meter_readings, session_bus_energy
WITH distance AS (
    SELECT assetnum, date_trunc('month', readingdate)::DATE AS month, sum(delta)::DOUBLE AS driven
    FROM bus_meter_readings
    WHERE metername = 'ODOMKMS'
    GROUP BY ALL
), repairs AS (
    SELECT assetnum, date_trunc('month', actualdate)::DATE AS month, sum(sign * linecost) AS spent
    FROM booked_lines
    WHERE actualdate IS NOT NULL AND assetnum IN (SELECT assetnum FROM assets WHERE assettype = 'FLOTA')
    GROUP BY ALL
), energy AS (
    SELECT assetnum, date_trunc('month', start_at)::DATE AS month, sum(kwh) AS charged FROM session_bus_energy GROUP BY ALL
)
SELECT assetnum, month, coalesce(driven, 0) AS km, coalesce(spent, 0) AS cost, coalesce(charged, 0) AS kwh,
    if(km > 0, cost / km, NULL) AS cost_per_km, if(km > 0, kwh / km, NULL) AS kwh_per_km
FROM distance FULL JOIN repairs USING (assetnum, month) FULL JOIN energy USING (assetnum, month)
