SELECT id, error_timestamp::DATE AS day, error_timestamp AS occurred_at,
    charge_box_alias || '-' || connector_id AS connector, coalesce(vendor_error_code, 0) AS vendor_code,
    error_description AS description, siteid AS company,
    list_max([s.numvalue FOR s IN specs IF s.assetattrid = 'CANOPI']) AS canopy
FROM charger_errors
LEFT JOIN assets ON assetnum = charge_box_alias AND assettype = 'CARGADOR'
WHERE error_timestamp IS NOT NULL
