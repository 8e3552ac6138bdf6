-- uses: hourly_energy_cost, hourly_meter_load, market_prices_load
WITH months AS (
    SELECT site, date_trunc('month', day)::DATE AS month, sum(kwh) AS kwh, max(factor) AS factor,
        coalesce(sum(block1_cost + block2_cost + spot_cost), 0) AS energy_cost, sum(block1_cost) AS block1_cost
    FROM hourly_energy_cost
    GROUP BY ALL
), rates AS (
    SELECT day AS month, max(value) FILTER (series = 'distribucion') AS distribution,
        max(value) FILTER (series = 'multiplicador') AS multiplier,
        distribution + max(value) FILTER (series = 'transmision') + max(value) FILTER (series = 'perdidas')
            + max(value) FILTER (series = 'restricciones') AS r
    FROM market_prices_load
    GROUP BY day
), reactive AS (
    SELECT site, date_trunc('month', day)::DATE AS month, sum(amount) AS kvarh
    FROM hourly_meter_load
    WHERE channel = 'kVarhR'
    GROUP BY ALL
)
SELECT m.site, m.month, m.kwh, m.energy_cost, m.energy_cost + (10 * m.factor + r) * m.kwh AS bus_cost,
    coalesce(kvarh, 0) * distribution * multiplier AS reactive_cost,
    o.block1_cost + (10 * o.factor + r) * o.kwh AS office_cost,
    bus_cost + reactive_cost + if(o.site IS NULL, 161403, 139021 + 0.2 * office_cost) AS total
FROM months m
LEFT JOIN rates USING (month)
LEFT JOIN reactive USING (site, month)
LEFT JOIN months o ON o.site = 'OF-' || m.site AND o.month = m.month
WHERE m.site NOT LIKE 'OF-%'
