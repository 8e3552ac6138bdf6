-- uses: attendance_ledger
WITH days AS (
    SELECT *, day = min(day) OVER person AS joins, day = max(day) OVER person AND day < DATE '2024-04-01' AS leaves
    FROM attendance_ledger
    WINDOW person AS (PARTITION BY cod_empl)
)
SELECT date_trunc('month', day)::DATE AS month, company,
    CASE WHEN year(fec_naci) BETWEEN 1946 AND 1964 THEN ' 60-78' WHEN year(fec_naci) BETWEEN 1965 AND 1979 THEN ' 45-59'
        WHEN year(fec_naci) BETWEEN 1980 AND 2000 THEN ' 24-44' WHEN year(fec_naci) BETWEEN 2001 AND 2010 THEN ' 14-23'
        ELSE 'Mayor de 14' END AS age_range,
    count(DISTINCT cod_empl) AS drivers, count(DISTINCT cod_empl) FILTER (days.absent_hours > 0) AS absent_drivers,
    count(*) FILTER (joins) AS joiners, count(*) FILTER (days.leaves) AS leavers,
    sum(scheduled_hours)::BIGINT AS scheduled_hours, sum(absent_hours)::BIGINT AS absent_hours,
    sum(days.absent_hours) / sum(days.scheduled_hours) AS absence_rate
FROM days JOIN employees USING (cod_empl)
GROUP BY ALL
