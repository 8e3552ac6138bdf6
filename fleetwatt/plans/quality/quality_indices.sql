-- uses: scorecard_inputs, onboard_system_inputs
SELECT month, company, safety_weight * 10000 / nullif(run_km, 0) AS safety,
    list_avg([done_trips / planned_trips, run_km / nullif(planned_km, 0)]) AS compliance,
    run_km / nullif(breakdowns, 0) AS reliability, if(departures = 0, 1, punctual / departures) AS punctuality,
    points * 10000 / nullif(run_km, 0) AS conduct,
    if(0 NOT IN (trv, tev, trs, tes), 0.2 * trv / tev + 0.3 * trs / tes, 0)
        + if(0 NOT IN (ecp, ep), 0.2 * ecp / ep, 0)
        + if(0 NOT IN (me, te, ttr), 0.03 * me / if(company = 'OPA', 193, 213) + 0.07 * te / ttr, 0)
        + if(0 NOT IN (vr, expected_videos), 0.2 * vr / expected_videos, 0) AS systems
FROM scorecard_inputs LEFT JOIN onboard_system_inputs USING (month, company)
