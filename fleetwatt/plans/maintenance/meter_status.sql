-- uses: meter_readings_load
SELECT assetnum, meter, count(*) AS readings, max(read_at) FILTER (reading IS NOT NULL) AS last_read_at,
    last(reading ORDER BY read_at, reading) FILTER (reading IS NOT NULL AND read_at IS NOT NULL) AS last_reading,
    coalesce(sum(delta), 0) AS life_to_date,
    (coalesce(sum(delta) FILTER (read_at IS NOT NULL), 0)
        - coalesce(first(delta ORDER BY read_at, delta NULLS FIRST) FILTER (read_at IS NOT NULL), 0))
        / nullif(max(read_at)::DATE - min(read_at)::DATE, 0) AS daily_average
FROM meter_readings_load
GROUP BY assetnum, meter
