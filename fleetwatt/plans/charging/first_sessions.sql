-- Each transaction from its earliest pull, with local times and numeric charges.
WITH parsed AS (
    SELECT DISTINCT ON (id) *,
        list_transform([start_event_timestamp, stop_event_timestamp], lambda t:
            try_strptime(regexp_extract(t, '^\S{24}$'), '%Y-%m-%dT%H:%M:%S.%gZ') - INTERVAL 5 HOUR) AS times,
        list_transform([start_value, stop_value], lambda t:
            try_cast(regexp_extract(t, '^-?\d+(\.\d+)?$') AS DECIMAL(18, 6))) AS charges
    FROM charge_transactions
    ORDER BY id, pulled_on
)
SELECT * EXCLUDE (times, charges), times[1] AS start_at, times[2] AS end_at, charges[1] AS start_soc,
    charges[2] AS end_soc, charges[2] - charges[1] AS soc_gain
FROM parsed
