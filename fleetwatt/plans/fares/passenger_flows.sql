WITH boardings AS (
    SELECT DISTINCT numero_tarjeta AS card, fecha_transaccion AS tapped, linea AS line, estacion_parada
    FROM fare_taps WHERE linea IS NOT NULL
), trips AS (
    SELECT card, line, lead(line) OVER w AS next_line, lead(tapped) OVER w - tapped AS pause
    FROM boardings WHERE card IS NOT NULL AND tapped IS NOT NULL
    WINDOW w AS (PARTITION BY card, tapped::DATE ORDER BY tapped, line)
), flows AS (
    SELECT line, next_line, count(*) AS trips, count(*) FILTER (pause < INTERVAL 6601 SECOND) AS transfers,
        count(DISTINCT card) AS cards
    FROM trips WHERE next_line IS NOT NULL GROUP BY ALL
)
SELECT line, next_line, (row_number() OVER (PARTITION BY line ORDER BY trips DESC, next_line))::INTEGER AS place,
    trips, transfers, cards, trips / sum(trips) OVER (PARTITION BY line) AS share, share * total AS estimated_trips
FROM flows JOIN (SELECT line, count(*) AS total FROM boardings GROUP BY line) USING (line)
QUALIFY place <= 5
