-- uses: booked_lines, bus_assets, bus_meter_readings
WITH facts AS (
    SELECT readingdate::DATE AS day, siteid AS company, bus_class, assetnum AS bus, delta::DOUBLE AS driven
    FROM bus_meter_readings JOIN bus_assets USING (assetnum) WHERE metername = 'ODOMKMS'
    UNION ALL BY NAME
    SELECT actualdate::DATE AS day, siteid AS company, bus_class, sign * linecost AS spent
    FROM booked_lines JOIN bus_assets USING (assetnum)
    UNION ALL BY NAME
    SELECT if(regexp_full_match(mes, '\d\d?/\d\d/\d{4}'), try_strptime(mes, '%d/%m/%Y')::DATE, NULL) AS day,
        empresa AS company, tipologia AS bus_class, ctdad_bus, kilometros, presupuesto
    FROM fleet_budget
), totals AS (
    SELECT date_trunc('month', day)::DATE AS month,
        nullif(translate(trim(company, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS company,
        nullif(translate(trim(bus_class, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS bus_class,
        count(DISTINCT bus) AS buses, coalesce(round(sum(driven), 6), 0) AS km, coalesce(sum(spent), 0) AS cost,
        sum(ctdad_bus)::BIGINT AS budget_buses, sum(kilometros)::BIGINT AS budget_km, sum(presupuesto)::BIGINT AS budget_cost
    FROM facts
    WHERE day IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, km - budget_km AS km_variance, cost - budget_cost AS cost_variance, if(km > 0, cost / km, NULL) AS cost_per_km,
    if(budget_km > 0, budget_cost / budget_km, NULL) AS budget_cost_per_km
FROM totals
