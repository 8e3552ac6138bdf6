-- uses: safety_events
SELECT *, rank() OVER (PARTITION BY month ORDER BY speeding_bursts + braking_bursts DESC) AS place
FROM (
    SELECT date_trunc('month', day)::DATE AS month, driver,
        count(DISTINCT burst) FILTER (kind = 'ALA3') AS speeding_bursts,
        count(DISTINCT burst) FILTER (kind = 'ALA2') AS braking_bursts,
        count(*) FILTER (kind NOT IN ('ALA2', 'ALA3')) AS other_events,
        max(value) FILTER (kind = 'ALA3') AS top_speed
    FROM safety_events
    WHERE driver <> 0
    GROUP BY ALL
)
