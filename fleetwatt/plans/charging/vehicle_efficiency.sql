-- uses: session_bus_energy, bus_meter_readings
WITH days AS (
    SELECT assetnum, start_at::DATE AS day, bus_class, coalesce(sum(kwh::DECIMAL(24, 6)), 0) AS kwh
    FROM session_bus_energy
    GROUP BY ALL
), metered AS (
    SELECT *, (SELECT reading FROM bus_meter_readings r
        WHERE r.assetnum = d.assetnum AND readingdate::DATE = day AND metername = 'ODOMKMS' AND reading IS NOT NULL
        ORDER BY readingdate DESC, reading DESC LIMIT 1) AS odometer
    FROM days d
), driven AS (
    SELECT *, odometer - lag(odometer) OVER (PARTITION BY assetnum ORDER BY day) AS km FROM metered
), rated AS (
    SELECT *, sum(kwh) OVER m / nullif(sum(km) OVER m, 0) AS month_rate
    FROM driven
    WINDOW m AS (PARTITION BY assetnum, date_trunc('month', day))
), centred AS (
    SELECT *, abs(month_rate - median(month_rate) OVER (PARTITION BY bus_class)) AS distance FROM rated
)
SELECT assetnum, day, bus_class, kwh::DOUBLE AS kwh, odometer::DOUBLE AS odometer, km::DOUBLE AS km, month_rate,
    coalesce(bus_class IS NOT NULL AND distance <= 2 * median(distance) OVER (PARTITION BY bus_class), false) AS inlier
FROM centred
