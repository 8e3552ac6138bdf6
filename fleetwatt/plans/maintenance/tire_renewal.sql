-- uses: tire_move_records, tire_register_records
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(fecha_ultima_inspeccion)), DATE '2024-03-31',
        INTERVAL 1 MONTH))::DATE AS month
    FROM tire_move_records WHERE codigo IS NOT NULL
), in_use AS (
    SELECT month, codigo, max(vida) > 0 AS retreaded
    FROM calendar JOIN tire_move_records m ON fecha_ultima_inspeccion < month + INTERVAL 1 MONTH
    WHERE codigo IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM tire_register_records r WHERE r.codigo = m.codigo AND fecha_desecho < month)
    GROUP BY ALL
), months AS (
    SELECT month, count(codigo) AS tires, count(*) FILTER (in_use.retreaded) AS retreaded,
        100 * count(*) FILTER (in_use.retreaded) / nullif(count(codigo), 0) AS retreaded_pct
    FROM calendar LEFT JOIN in_use USING (month)
    GROUP BY month
)
SELECT *, retreaded_pct - lag(retreaded_pct) OVER (ORDER BY month) AS change_pct FROM months
