-- uses: first_sessions
WITH hours AS (
    SELECT id, siteid AS company, start_at, end_at, total_value,
        unnest(range(date_trunc('hour', start_at), end_at, INTERVAL 1 HOUR)) AS hour_start
    FROM first_sessions LEFT JOIN assets ON assettype = 'CARGADOR' AND assetnum = charge_box_name
    WHERE end_at > start_at
), pieces AS (
    SELECT *, greatest(start_at, hour_start) AS since, least(end_at, hour_start + INTERVAL 1 HOUR) AS until FROM hours
), crowds AS (
    SELECT *, (SELECT count(*) FROM pieces o WHERE o.company IS NOT DISTINCT FROM p.company
        AND o.hour_start = p.hour_start AND o.since <= p.since AND p.since < o.until) AS active
    FROM pieces p
)
SELECT company, hour_start, count(*) AS sessions,
    sum(coalesce(total_value, 0) * epoch(until - since) / epoch(end_at - start_at)) AS kwh,
    max(active) AS peak_sessions, first(since ORDER BY active DESC, since) AS peak_at
FROM crowds GROUP BY ALL
