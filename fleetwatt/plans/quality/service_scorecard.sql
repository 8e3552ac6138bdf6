-- uses: quality_indices
WITH scores AS (
    SELECT month, company,
        if(safety < 0.85, least(100, 60 + 40 * (0.85 - safety) / 0.22), 0) AS safety,
        if(compliance >= 0.95, least(100, 60 + 40 * (compliance - 0.95) / 0.03), 0) AS compliance,
        if(punctuality >= 0.75, least(100, 60 + 40 * (punctuality - 0.75) / 0.15), 0) AS punctuality,
        if(reliability < 7000, 0, least(100, 60 + 40 * (reliability - 7000) / 3000)) AS reliability,
        if(conduct <= 30, least(100, 60 + 40 * (30 - conduct) / 19), 0) AS conduct,
        if(systems >= 0.85, least(100, 60 + 40 * (systems - 0.85) / 0.1), 0) AS systems,
        if(month = DATE '2023-12-01', 3, 0)::DOUBLE AS survey
    FROM quality_indices
), totals AS (
    SELECT *, round(survey + list_dot_product([safety, compliance, punctuality, reliability, conduct, systems], CASE
        WHEN month BETWEEN DATE '2022-04-01' AND DATE '2023-09-01' THEN [0.1579, 0.3158, 0.1579, 0.1579, 0.2105, 0]
        WHEN month BETWEEN DATE '2024-03-01' AND DATE '2025-09-01' THEN [0.1765, 0.3529, 0, 0.1765, 0.2353, 0.0588]
        WHEN year(month) BETWEEN 2023 AND 2026 THEN [0.15, 0.3, 0.15, 0.15, 0.2, 0.05]
    END::DOUBLE[]), 9) AS total
    FROM scores
)
SELECT *, CASE WHEN total < 60 THEN 'E' WHEN total < 70 THEN 'D' WHEN total < 80 THEN 'C' WHEN total < 90 THEN 'B'
    WHEN total <= 120 THEN 'A' END AS grade
FROM totals
