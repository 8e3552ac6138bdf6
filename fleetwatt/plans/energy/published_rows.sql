-- The published rows that have a readable day, with their daily value and their hourly values.
WITH parsed AS (
    SELECT serie, pulled_on,
        CASE
            WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') THEN try_cast(fecha AS DATE)
            WHEN regexp_full_match(fecha, '\d\d [a-z]{3}\. \d{4}') THEN try_cast(fecha[9:] || '-' || list_position(
                string_split('ene feb mar abr may jun jul ago sep oct nov dic', ' '), fecha[4:6]) || '-' || fecha[:2] AS DATE)
        END AS day,
        try_cast(regexp_extract(replace(replace(valor, '.', ''), ',', '.'), '^-?\d+(\.\d+)?$') AS DOUBLE) AS value,
        list_value(*COLUMNS('hora\d+')) AS hours
    FROM market_series
)
SELECT * FROM parsed WHERE day IS NOT NULL
