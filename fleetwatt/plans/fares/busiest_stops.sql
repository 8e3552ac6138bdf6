WITH points AS (
    SELECT linea AS line, estacion_parada AS stop, count(*) AS taps, count(DISTINCT numero_tarjeta) AS cards
    FROM (SELECT DISTINCT * FROM fare_taps) WHERE linea IS NOT NULL AND estacion_parada IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT 'network' AS scope, *, row_number() OVER (ORDER BY taps DESC, line, stop) AS place FROM points QUALIFY place <= 100
    UNION ALL
    SELECT 'line', *, row_number() OVER (PARTITION BY line ORDER BY taps DESC, stop) AS place FROM points QUALIFY place <= 5
), lines AS (
    SELECT linea AS line, count(DISTINCT numero_tarjeta) AS line_cards FROM fare_taps GROUP BY ALL
)
SELECT scope, line, stop, place::INT AS place, taps, cards, line_cards, cards / nullif(line_cards, 0) AS card_share
FROM listed JOIN lines USING (line)
