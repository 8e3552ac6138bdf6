-- uses: first_sessions
SELECT vehicle_info AS vehicle, if(vehicle_info LIKE 'LM%', 'guest', 'own') AS fleet,
    max(start_at)::DATE AS last_full_day, (DATE '2024-04-01' - last_full_day)::INT AS days_since,
    CASE WHEN fleet = 'own' AND days_since < 4 THEN 92 WHEN fleet = 'guest' AND days_since < 5 THEN 90 ELSE 100 END AS target_soc,
    fleet = 'own' AND days_since > 4 AS overdue
FROM first_sessions
WHERE end_soc = 100 AND start_at IS NOT NULL AND (vehicle_info LIKE 'LM%' OR length(vehicle_info) = 6)
GROUP BY vehicle_info
