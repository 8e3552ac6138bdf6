-- uses: market_prices_load
SELECT s.day, s.hour, s.value AS spot_price, if(s.value > t.value, p.value, s.value) AS effective_price,
    coalesce(s.value > t.value, false) AS replaced
FROM market_prices_load s
LEFT JOIN market_prices_load t ON t.day = s.day AND t.series = 'escasez_activacion'
LEFT JOIN market_prices_load p ON p.day = s.day AND p.series = 'escasez_ponderado'
WHERE s.series = 'bolsa'
