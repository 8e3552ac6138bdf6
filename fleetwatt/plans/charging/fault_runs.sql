-- Every run of messages about one fault, settled or not.
WITH flagged AS (
    SELECT *, coalesce(error_timestamp > lag(error_timestamp) OVER w + INTERVAL 1 HOUR, true) AS starts
    FROM (SELECT DISTINCT ON (id) * FROM charger_errors)
    WHERE error_timestamp IS NOT NULL AND charge_box_alias IS NOT NULL AND connector_id IS NOT NULL
        AND error_description IS NOT NULL
    WINDOW w AS (PARTITION BY charge_box_alias, connector_id, error_description ORDER BY error_timestamp)
), started AS (
    SELECT *, max(error_timestamp) FILTER (starts)
        OVER (PARTITION BY charge_box_alias, connector_id, error_description ORDER BY error_timestamp) AS started_at
    FROM flagged
)
SELECT charge_box_alias AS charger, connector_id, error_description AS description, started_at,
    strftime(started_at, '%Y%m%d%H%M%S') || charge_box_alias || '-' || connector_id AS incident_id,
    max(error_timestamp) AS ended_at, date_sub('second', started_at, ended_at) AS downtime_seconds,
    count(*) AS messages, coalesce(first(vendor_error_code ORDER BY error_timestamp, id), 0) AS vendor_code,
    any_value(error_alarm ORDER BY error_timestamp, id) AS alarm,
    any_value(error_source ORDER BY error_timestamp, id) AS source
FROM started
GROUP BY charge_box_alias, connector_id, error_description, started_at
