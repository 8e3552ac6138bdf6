-- uses: charge_reading_fusion
WITH RECURSIVE polls AS MATERIALIZED (
    SELECT *, (polled_at - INTERVAL 12 HOUR)::DATE AS night,
        row_number() OVER (PARTITION BY vehicle, night ORDER BY polled_at) AS step
    FROM charge_reading_fusion
    WHERE polled_at::TIME >= TIME '18:01:00' OR polled_at::TIME <= TIME '06:00:00'
), states AS (
    SELECT vehicle, polled_at, night, state, soc, dispenser, bay, false AS connected, step FROM polls WHERE step = 1
    UNION ALL
    SELECT p.vehicle, p.polled_at, p.night,
        CASE
            WHEN s.state = 'Finished' THEN 'Finished'
            WHEN p.state = 'Stopped' OR p.state = 'Disconnected' AND s.state <> 'Disconnected'
                THEN if(p.soc >= p.target_soc, 'Finished', 'Failed')
            ELSE p.state
        END,
        p.soc, coalesce(p.dispenser, s.dispenser), coalesce(p.bay, s.bay), p.dispenser IS NOT NULL, p.step
    FROM states s
    JOIN polls p ON p.vehicle = s.vehicle AND p.night = s.night AND p.step = s.step + 1
)
SELECT * EXCLUDE (step) FROM states
