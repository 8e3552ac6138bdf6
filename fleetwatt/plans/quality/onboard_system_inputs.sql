-- uses: cases_with_lines
WITH measured AS (
    SELECT date_trunc('month', occurred_at)::DATE AS month, company,
        coalesce(list_position([falgie, falgcpas, falgbpan, falgim], 1), 0) AS flag,
        coalesce(COLUMNS('^(trv|tev|trs|tes|ecp|ep|vr|pe|cc|me|te|ttr)$'), 0)::BIGINT
    FROM cases_with_lines
    WHERE family = 'ITS' AND company IS NOT NULL AND status <> 'Contestado Contundente'
        AND occurred_at::DATE NOT IN (DATE '2024-01-09', DATE '2024-02-20')
), rated AS (
    SELECT *, nullif(CASE flag
        WHEN 2 THEN ecp / ep
        WHEN 3 THEN vr / (2 * cc * pe)
        WHEN 4 THEN if(te = 0 AND ttr = 0, me, (me + te / ttr) / 2)
    END, 'NaN'::DOUBLE) AS ratio
    FROM measured
)
SELECT month, company,
    sum(if(flag = 1 AND nullif(trv / tev, 'NaN'::DOUBLE) > 1, 0, trv))::BIGINT AS trv, sum(tev)::BIGINT AS tev,
    sum(if(flag = 1 AND nullif(trs / tes, 'NaN'::DOUBLE) > 1, 0, trs))::BIGINT AS trs, sum(tes)::BIGINT AS tes,
    sum(if(flag = 2 AND ratio > 1, 0, ecp))::BIGINT AS ecp, sum(ep)::BIGINT AS ep,
    sum(if(flag = 3 AND ratio > 1, 0, vr))::BIGINT AS vr, sum(if(flag = 4 AND ratio > 1, 0, me))::BIGINT AS me,
    sum(if(flag = 4 AND ratio > 1, 0, te))::BIGINT AS te, sum(ttr)::BIGINT AS ttr,
    sum(2 * cc * pe)::BIGINT AS expected_videos
FROM rated
WHERE ratio IS NULL OR isfinite(ratio)
GROUP BY month, company
