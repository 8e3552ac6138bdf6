-- uses: cases_with_lines
WITH scored AS (
    SELECT *, family = 'ICS' AS trip, trip AND coalesce(cumplimiento, '') NOT IN ('DESCARTADO', 'NO APLICA') AS planned,
        status <> 'Contestado Contundente' AS upheld
    FROM cases_with_lines
    WHERE company IS NOT NULL AND occurred_at::DATE NOT IN (DATE '2024-01-09', DATE '2024-02-20')
)
SELECT date_trunc('month', occurred_at)::DATE AS month, company, count(*) FILTER (planned) AS planned_trips,
    coalesce(sum(km_programado) FILTER (planned), 0) AS planned_km, coalesce(sum(km_definitivo) FILTER (trip), 0) AS run_km,
    count(*) FILTER (trip AND cumplimiento LIKE 'CUMPLIDO%') AS done_trips,
    count(*) FILTER (trip AND despacho_inicial = 1 AND eval_puntualidad = 'Puntual') AS punctual,
    count(*) FILTER (trip AND despacho_inicial = 1 AND eval_puntualidad IN ('Puntual', 'No puntual')) AS departures,
    count(*) FILTER (family = 'DPV' AND upheld) AS breakdowns,
    coalesce(sum(puntos) FILTER (family = 'ICO' AND upheld), 0)::BIGINT AS points,
    coalesce(sum(CASE
        WHEN gravedad_evento ILIKE '%con lesionado%' THEN 3
        WHEN gravedad_evento ILIKE '%simple%' THEN 1
        WHEN gravedad_evento ILIKE '%con victima mortal%' THEN 18
    END) FILTER (family = 'ISV' AND upheld), 0)::BIGINT AS safety_weight
FROM scored
GROUP BY ALL
HAVING planned_trips > 0
