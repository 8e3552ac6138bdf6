WITH due AS (
    SELECT assetnum, p.pmnum, trim(regexp_replace(p.description, '[ \t\r\n]+', ' ', 'g'), ' ') AS description,
        coalesce(try_cast(regexp_extract(replace(replace(p.lastreading, '.', ''), ',', '.'), '^-?\d+(\.\d+)?$') AS DOUBLE), 0) AS last_reading,
        p.readingatnextwo - last_reading AS units_to_go,
        round_even(round(units_to_go / nullif(p.average, 0), 9), 0) AS days
    FROM (SELECT assetnum, unnest(plans) AS p FROM assets)
    WHERE p IS NOT NULL
)
SELECT * EXCLUDE (days),
    CASE WHEN days BETWEEN DATE '0001-01-01' - DATE '2024-04-01' AND DATE '9999-12-31' - DATE '2024-04-01'
        THEN DATE '2024-04-01' + days::INT END AS due_on
FROM due
