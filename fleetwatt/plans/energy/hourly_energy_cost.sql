-- uses: hourly_meter_load, effective_spot_price, market_prices_load
WITH hours AS (
    SELECT site, m.day, m.hour, amount AS kwh, effective_price, coalesce(b1.value, 0) AS c1, coalesce(b2.value, 0) AS c2,
        i.value AS i
    FROM hourly_meter_load m
    JOIN effective_spot_price USING (day, hour)
    ASOF LEFT JOIN (FROM market_prices_load WHERE series = 'bloque1') b1 ON b1.hour = m.hour AND b1.day <= m.day
    ASOF LEFT JOIN (FROM market_prices_load WHERE series = 'bloque2') b2 ON b2.hour = m.hour AND b2.day <= m.day
    ASOF LEFT JOIN (FROM market_prices_load WHERE series = 'ipp' AND value IS NOT NULL) i ON i.day <= m.day
    WHERE channel = 'kWhD'
)
SELECT site, day, hour, kwh, least(kwh, c1) AS block1_kwh, least(kwh - block1_kwh, c2) AS block2_kwh,
    kwh - block1_kwh - block2_kwh AS spot_kwh,
    round(CASE
        WHEN i IS NULL THEN NULL
        WHEN year(day) = 2022 THEN 147.65 / 128.63 * least(1.155, i / 147.65)
        WHEN year(day) = 2023 THEN 147.65 / 128.63 * 1.155 * i / 176.17
        ELSE i / 128.63
    END, 9) AS factor,
    189.35 * factor * block1_kwh AS block1_cost, 192.68 * factor * block2_kwh AS block2_cost,
    effective_price * spot_kwh AS spot_cost
FROM hours
