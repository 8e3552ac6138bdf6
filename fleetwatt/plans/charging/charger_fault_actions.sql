-- uses: fault_runs
SELECT charger, connector_id, r.description, started_at, downtime_seconds, siteid AS company, vendor_code,
    nullif(trim(regexp_replace(severity, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS severity,
    nullif(trim(regexp_replace(suggested_action, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS action
FROM fault_runs r
LEFT JOIN assets ON assetnum = charger AND assettype = 'CARGADOR'
LEFT JOIN charger_fault_codes ON code = vendor_code
