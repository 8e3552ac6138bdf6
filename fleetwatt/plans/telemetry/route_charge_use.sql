-- uses: typed_frames
WITH ordered AS (
    SELECT id_vehiculo AS vehicle, read_at, id_ruta AS route, nivel_restante_energia AS soc,
        row_number() OVER w AS seq, lead(read_at) OVER w AS until
    FROM typed_frames WHERE id_vehiculo IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle ORDER BY read_at, route NULLS FIRST, soc NULLS FIRST)
), readings AS (
    SELECT vehicle, seq, soc - lead(soc) OVER w AS fall, epoch_ms(lead(read_at) OVER w) - epoch_ms(read_at) AS gap
    FROM ordered WHERE soc IS NOT NULL WINDOW w AS (PARTITION BY vehicle ORDER BY seq)
), stretches AS (
    SELECT *, epoch_ms(until) - epoch_ms(read_at) AS length FROM ordered ASOF JOIN readings USING (vehicle, seq)
    WHERE until > read_at AND fall >= 0 AND gap <= 3600000
)
SELECT route, read_at::DATE AS day, count(DISTINCT vehicle) AS buses, sum(length) / 3600000 AS hours,
    sum(fall * length / gap) AS soc_used, soc_used / hours AS soc_per_hour
FROM stretches GROUP BY route, day
