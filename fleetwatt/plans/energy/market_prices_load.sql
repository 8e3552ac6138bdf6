-- uses: published_rows
WITH loaded AS (
    SELECT *, unnest(if(serie IN ('bolsa', 'bloque1', 'bloque2'), range(24), [NULL]))::INT AS hour
    FROM published_rows r
    WHERE day > DATE '2021-01-01'
        AND NOT EXISTS (SELECT 1 FROM published_rows e WHERE e.serie = r.serie AND e.pulled_on < r.pulled_on AND e.day >= r.day)
)
SELECT serie AS series, day, hour, max(if(hour IS NULL, value, hours[hour + 1])) AS value
FROM loaded
GROUP BY ALL
