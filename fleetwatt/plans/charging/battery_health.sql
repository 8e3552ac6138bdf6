-- uses: session_bus_energy, bus_meter_readings, bus_assets
WITH distance AS (
    SELECT assetnum, date_trunc('month', readingdate)::DATE AS month, coalesce(sum(delta), 0) AS km
    FROM bus_meter_readings
    WHERE metername = 'ODOMKMS'
    GROUP BY ALL
), energy AS (
    SELECT assetnum, date_trunc('month', start_at)::DATE AS month, coalesce(sum(kwh), 0) AS kwh
    FROM session_bus_energy
    WHERE year(start_at) >= 2023
    GROUP BY ALL
), own AS (
    SELECT assetnum, month, sum(kwh) OVER w / nullif(sum(km) OVER w, 0) AS own_rate
    FROM distance JOIN energy USING (assetnum, month)
    WINDOW w AS (PARTITION BY assetnum ORDER BY month)
), rated AS (
    SELECT assetnum, month, km, coalesce(own_rate, (SELECT median(own_rate) FROM own)) AS rate,
        0.8 * if(bus_class = 'BUSETON', 282, 383) AS usable
    FROM distance LEFT JOIN own USING (assetnum, month) JOIN bus_assets USING (assetnum)
)
SELECT assetnum, month, km::DOUBLE AS km, (sum(km) OVER w)::DOUBLE AS total_km, rate,
    sum(km * rate) OVER w AS throughput_kwh, 100 - 20 * throughput_kwh / (usable * 3500) AS soh,
    round_even(round(throughput_kwh / usable, 10), 0)::BIGINT AS cycles
FROM rated
WINDOW w AS (PARTITION BY assetnum ORDER BY month)
