-- uses: fault_runs
SELECT r.*, siteid AS company
FROM fault_runs r
LEFT JOIN assets ON assetnum = charger AND assettype = 'CARGADOR'
WHERE started_at < TIMESTAMP '2024-03-31'
